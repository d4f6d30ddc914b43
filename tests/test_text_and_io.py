"""Text cleaning, the stemmer, CSV round trips and flat exports."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions import porter
from ratecraft.functions import text as X
from ratecraft.operators import corpus as C
from ratecraft.plans import ingest
from ratecraft.sources.csv_files import read_csv, write_csv

# Worked examples from the 1980 paper describing the algorithm.
PAPER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "valenci": "valenc", "hesitanci": "hesit", "digitizer": "digit",
    "conformabli": "conform", "radicalli": "radic", "differentli": "differ", "vileli": "vile",
    "analogousli": "analog", "vietnamization": "vietnam", "predication": "predic", "operator": "oper",
    "feudalism": "feudal", "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous",
    "formaliti": "formal", "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic",
    "formative": "form", "formalize": "formal", "electriciti": "electr", "electrical": "electr",
    "hopeful": "hope", "goodness": "good", "revival": "reviv", "allowance": "allow", "inference": "infer",
    "airliner": "airlin", "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens",
    "irritant": "irrit", "replacement": "replac", "adjustment": "adjust", "dependent": "depend",
    "adoption": "adopt", "homologou": "homolog", "communism": "commun", "activate": "activ",
    "angulariti": "angular", "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler",
    "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
}


def test_stemmer_reproduces_paper_examples():
    for word, stem in PAPER_EXAMPLES.items():
        assert porter.stem(word) == stem, word


def test_stemmer_takes_very_long_words():
    assert len(porter.stem("y" * 5000)) >= 4999


def test_lemma_table_may_be_large(spark):
    lemma = spark.range(120_000).selectExpr("'w' || id AS word", "'l' || id AS lemma")
    rows = spark.createDataFrame([("a", ["w7", "other", "w119999", "w7"]), ("b", []), (None, ["w1"])], "review_id string, tokens array<string>")
    found = {r.review_id: (r.tokens, r.lemmas) for r in C.with_lemmas(rows, lemma).collect()}
    assert found == {"a": (["w7", "other", "w119999", "w7"], ["l7", "other", "l119999", "l7"]), "b": ([], []), None: (["w1"], ["l1"])}


def test_cleaning_keeps_order_repeats_and_empty_rows(spark):
    # Made-up review texts for the test: accents, digits, apostrophes, all capitals, null and blank.
    rows = [("a", "The FOOD was GREAT, great!! Café 10/10"), ("b", None), ("c", "   "),
            ("d", "don't stop; the the"), ("e", "İstanbul kebab\r\nKEBABS")]
    df = spark.createDataFrame(rows, "review_id string, text string")
    got = {r.review_id: r.clean_text for r in C.clean_text(df, "text", ["the", "was", "don", "t"]).collect()}
    assert got["a"] == "food great great caf"
    assert got["b"] == "" and got["c"] == ""
    assert got["d"] == "stop"
    assert got["e"] == "stanbul kebab kebab"


def test_letter_tokens_lowercase_ascii_runs(spark):
    df = spark.createDataFrame([("ÀBC déf GHI's",)], "t string")
    assert df.select(X.letter_tokens("t").alias("x")).first()["x"] == ["bc", "d", "f", "ghi", "s"]


def test_csv_round_trip_keeps_text_exact(spark, scratch):
    # Made-up texts with quotes, separators, line breaks, outer spaces and a trailing backslash.
    texts = ['plain', 'comma, inside', 'quote " inside', '"quoted"', 'line\nbreak', 'crlf\r\nbreak',
             '  padded  ', '', None, 'back\\', 'unicode ✓ 中文', 'stars']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    path = os.path.join(scratch, "roundtrip")
    write_csv(df, path)
    back = read_csv(spark, path, T.StructType([T.StructField("id", T.IntegerType()),
                                               T.StructField("text", T.StringType())]))
    assert sorted((r.id, r.text) for r in back.collect()) == list(enumerate(texts))


def _json(value):
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def test_flatten_business_matches_json_dumps(spark, odd):
    source = pq.read_table(f"{odd}/business.parquet").to_pylist()
    expected = {}
    for r in source:
        maps = {k: (None if r[k] is None else _json(dict(sorted(dict(r[k]).items())))) for k in ("attributes", "hours")}
        expected[r["business_id"]] = (r["name"], r["city"], r["latitude"], r["review_count"], maps["attributes"],
                                      None if r["categories"] is None else _json(r["categories"]), maps["hours"])
    got = {r.business_id: (r.name, r.city, r.latitude, r.review_count, r.attributes_json, r.categories_json,
                           r.hours_json) for r in ingest.flatten_business(spark, odd).collect()}
    assert got == expected


def test_flatten_reviews_round_trips_text(spark, odd):
    source = pq.read_table(f"{odd}/review.parquet").to_pylist()
    expected = {r["review_id"]: (r["text"], r["stars"], r["date"].isoformat(), r["useful"]) for r in source}
    got = {r.review_id: (r.text, r.stars, r.date_text, r.useful) for r in ingest.flatten_reviews(spark, odd).collect()}
    assert got == expected


def test_ingest_quarantines_out_of_range_rows(spark, scratch):
    # Made-up business rows for the test, one per failed check plus a repeat.
    rows = [("b1", 4.5, 36.1, -115.2, 10), ("b2", 7.0, 36.1, -115.2, 3), ("b3", None, 95.0, 0.0, 1),
            ("b4", 3.0, None, 200.0, 1), ("b5", 2.0, 1.0, 1.0, -1), ("b1", 4.5, 36.1, -115.2, 10)]
    schema = "business_id string, stars double, latitude double, longitude double, review_count int"
    df = spark.createDataFrame(rows, schema)
    from ratecraft.operators import records as R
    out = os.path.join(scratch, "ingest_check")
    kept = ingest._store(df.dropDuplicates(["business_id"]), R.business_problem(), out)
    assert sorted(r.business_id for r in kept.collect()) == ["b1"]
    reasons = {r.business_id: r.problem for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert reasons == {"b2": "stars_out_of_range", "b3": "latitude_out_of_range",
                       "b4": "longitude_out_of_range", "b5": "negative_review_count"}


def test_ingest_reviews_flags_orphans(spark, odd):
    business = {r["business_id"] for r in pq.read_table(f"{odd}/business.parquet").to_pylist()}
    source = pq.read_table(f"{odd}/review.parquet").to_pylist()
    expected = {r["review_id"]: r["business_id"] in business for r in source if r["stars"] is not None
                and 1 <= r["stars"] <= 5}
    got = {r.review_id: r.known_business for r in ingest.ingest_reviews(spark, odd).collect()}
    assert got == expected


def test_written_corpus_reads_back_with_labels(spark, sf, scratch):
    from ratecraft.plans import corpus
    from ratecraft.sources.csv_files import read_labelled_corpus

    out = os.path.join(scratch, "corpus_csv")
    written = corpus.clean_review_corpus(spark, sf, out_dir=out)
    back = read_labelled_corpus(spark, out)
    assert sorted((r.clean_text, r.stars) for r in written.collect()) == sorted(
        (r.text, r.stars) for r in back.collect())
    assert back.where(F.col("text") == "").count() == written.where(F.col("clean_text") == "").count()


def test_lemmas_of_odd_word_lists(spark):
    from ratecraft.operators.corpus import with_lemmas

    # Made-up words for the test; the dictionary repeats a word and lacks a lemma.
    lemma = spark.createDataFrame([("worst", "bad"), ("dishes", "dish"), ("dishes", "dish"), ("odd", None), (None, "x")], "word string, lemma string")
    rows = spark.createDataFrame([(1, ["worst", "dishes", "worst", "new"]), (2, []), (3, ["odd", "dishes"])], "id int, tokens array<string>")
    for parts in (1, 3):
        got = {r.id: (r.tokens, r.lemmas) for r in with_lemmas(rows.repartition(parts), lemma).collect()}
        assert got == {1: (["worst", "dishes", "worst", "new"], ["bad", "dish", "bad", "new"]), 2: ([], []), 3: (["odd", "dishes"], ["odd", "dish"])}
    assert with_lemmas(rows, lemma.limit(0)).where("tokens != lemmas").count() == 0
