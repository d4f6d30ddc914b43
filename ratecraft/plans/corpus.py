"""Corpus jobs: tokens, stop words, stems, lemmas, variants and word statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import corpus as C
from ratecraft.plans.corpus_cache import labelled_corpus
from ratecraft.plans.reports import write_city_extracts
from ratecraft.session import materialize, output_folder
from ratecraft.sources.csv_files import read_extract_rows, write_csv
from ratecraft.sources.tables import read_table, stop_words


def _review(spark, folder):
    return read_table(spark, folder, "review")


def tokenize_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case ASCII letter runs of every distinct review."""
    return C.tokenized(_review(spark, folder))


TOKENIZE_LETTERS_SQL = """
SELECT review_id, list_transform(regexp_extract_all(coalesce(any_value(text), ''), '[A-Za-z]+'), lambda w: lower(w)) AS tokens
FROM review GROUP BY review_id"""


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Letter tokens of every distinct review without stop words."""
    return C.without_stop_words(_review(spark, folder), stop_words(spark, folder))


REMOVE_STOPWORDS_SQL = """
WITH t AS (SELECT review_id,
                  list_transform(regexp_extract_all(coalesce(any_value(text), ''), '[A-Za-z]+'), lambda w: lower(w)) AS toks
           FROM review GROUP BY review_id),
s AS (SELECT list(word) AS stops FROM stopword)
SELECT review_id, list_filter(toks, lambda w: NOT list_contains(s.stops, w)) AS tokens FROM t, s"""


def clean_review_corpus(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean every distinct review into Porter stems and write the labelled corpus.

    The corpus is computed once into the checkpoint folder (and shared with
    the other corpus and model jobs of the application), written as headed
    CSV (text, stars) for the models, and returned with its review ids.
    """
    corpus = labelled_corpus(spark, folder).select("review_id", "stars", "clean_text")
    path = out_dir or output_folder(spark, "clean_review_corpus")
    write_csv(corpus.select(F.col("clean_text").alias("text"), "stars"), path)
    return corpus


def clean_city_extracts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the restaurant reviews of each extract city as CSV, and a cleaned corpus from each written file.

    The raw extracts lie in ``raw/city=<name>`` of ``out_dir``, the cleaned ones
    (text, stars) in ``clean/city=<name>``. Malformed rows and repeated headers of
    the raw files are skipped.
    """
    path = out_dir or output_folder(spark, "clean_city_extracts")
    write_city_extracts(spark, folder, f"{path}/raw")
    rows = C.clean_text(read_extract_rows(spark, f"{path}/raw"), "text", stop_words(spark, folder))
    corpus = materialize(rows.select("city", "review_id", "clean_text", F.col("stars").try_cast("int").alias("stars")))
    write_csv(corpus.select("city", F.col("clean_text").alias("text"), "stars"), f"{path}/clean", partition_by=["city"])
    return corpus


def stem_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct non-stop word stemmed once, with its occurrences."""
    tokens = C.without_stop_words(_review(spark, folder), stop_words(spark, folder))
    return C.stem_vocabulary(tokens)


def lemmatize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Non-stop words of every review replaced by their lemma where the table has one."""
    tokens = C.without_stop_words(_review(spark, folder), stop_words(spark, folder)).select("review_id", "tokens").distinct()
    return C.with_lemmas(tokens, read_table(spark, folder, "lemma")).select("review_id", F.array_join("lemmas", " ").alias("lemma_text"))


LEMMATIZE_CORPUS_SQL = """
WITH t AS (SELECT review_id,
                  list_transform(regexp_extract_all(coalesce(any_value(text), ''), '[A-Za-z]+'), lambda w: lower(w)) AS toks
           FROM review GROUP BY review_id),
s AS (SELECT list(word) AS stops FROM stopword),
k AS (SELECT review_id, list_filter(toks, lambda w: NOT list_contains(s.stops, w)) AS toks FROM t, s),
e AS (SELECT review_id, unnest(toks) AS w, generate_subscripts(toks, 1) AS pos FROM k),
m AS (SELECT e.review_id, string_agg(coalesce(l.lemma, e.w), ' ' ORDER BY e.pos) AS lemma_text
      FROM e LEFT JOIN lemma l ON l.word = e.w GROUP BY e.review_id)
SELECT k.review_id, coalesce(m.lemma_text, '') AS lemma_text FROM k LEFT JOIN m ON k.review_id = m.review_id"""


def preprocessing_variants(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The four compared corpora per review, each written as its own folder of text, stars."""
    variants = materialize(C.preprocessing_variants(_review(spark, folder), stop_words(spark, folder),
                                                    read_table(spark, folder, "lemma")))
    path = out_dir or output_folder(spark, "preprocessing_variants")
    write_csv(variants.select("variant", "text", "stars"), path, partition_by=["variant"])
    return variants


def _corpus(spark, folder):
    """The cleaned corpus, built once per application and folder (see labelled_corpus)."""
    return labelled_corpus(spark, folder).select("review_id", "stars", "clean_text")


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and containing reviews of every cleaned word."""
    return C.word_counts(_corpus(spark, folder))


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned words and all cleaned tokens."""
    return C.vocabulary_size(C.word_counts(_corpus(spark, folder)))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cleaned words, within about one percent."""
    return C.approx_vocabulary_size(_corpus(spark, folder))


def class_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent cleaned words of each star rating."""
    return C.class_top_words(_corpus(spark, folder))


def review_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile review length per star."""
    return C.length_quantiles(_review(spark, folder))
