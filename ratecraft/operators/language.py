"""Telling a text's language from character trigram profiles.

A profile is a multinomial Naive Bayes model over the character trigrams of
letter runs: text is lower-cased, every run of letters (any script) becomes
a word padded with one space on each side, and each word contributes its
overlapping three-character windows. For a language ``l`` with ``T(l)``
trigram occurrences, ``V`` distinct trigrams over all languages and
``n(l, g)`` occurrences of trigram ``g``:

    log p(g | l) = ln((n(l, g) + 1) / (T(l) + V))
    score(text, l) = ln prior(l) + sum over the text's trigrams of log p(g | l)

Unseen trigrams score ``ln(1 / (T(l) + V))``; writing every trigram's term
as that floor plus a correction ``d(l, g)`` means only trigrams present in
the profile need a join row. The profile has one row per trigram, with the
corrections of all languages side by side, so a text's trigram matches one row
at most. Spark broadcasts it when its measured size allows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANGUAGES = ("de", "en", "es", "fr")


def trigrams(text: Column | str) -> Column:
    """Character trigrams of the space-padded lower-case letter runs of ``text``; null gives []."""
    col = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit("\\p{L}+"), F.lit(0))
    padded = F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" ")))
    grams = F.transform(padded, lambda w: F.transform(F.sequence(F.lit(1), F.length(w) - 2),
                                                       lambda i: F.substring(w, i, 3)))
    return F.flatten(grams)


@dataclass
class LanguageProfiles:
    """``grams``: each trigram's correction per language (``d_en``, ...); per language the unseen floor and ``ln prior``."""

    grams: DataFrame
    floor: dict[str, float]
    log_prior: dict[str, float]


def normalized_label(lang: Column | str = "lang") -> Column:
    """The label lower-cased and trimmed when it is one of the known languages, else null."""
    col = F.lower(F.trim(F.col(lang) if isinstance(lang, str) else lang))
    return F.when(col.isin(*LANGUAGES), col)


def fit(samples: DataFrame, text_col: str = "text", label_col: str = "lang") -> LanguageProfiles:
    """Fit profiles from labelled samples; rows without a known label are ignored."""
    labelled = samples.select(normalized_label(label_col).alias("lang"), F.col(text_col).alias("text")) \
        .where(F.col("lang").isNotNull())
    counts = (labelled.select("lang", F.explode(trigrams("text")).alias("gram"))
              .groupBy("lang", "gram").agg(F.count("*").alias("n"))).cache()
    totals = {r["lang"]: r["t"] for r in counts.groupBy("lang").agg(F.sum("n").alias("t")).collect()}
    docs = {r["lang"]: r["c"] for r in labelled.groupBy("lang").count().withColumnRenamed("count", "c").collect()}
    v = counts.select("gram").distinct().count()
    import math
    all_docs = sum(docs.values())
    floor = {lang: -math.log(totals.get(lang, 0) + v) if v else 0.0 for lang in LANGUAGES}
    log_prior = {lang: (math.log(docs[lang] / all_docs) if docs.get(lang) else None) for lang in LANGUAGES}
    floor_col = F.create_map(*[x for lang in LANGUAGES for x in (F.lit(lang), F.lit(floor[lang]))])
    total_col = F.create_map(*[x for lang in LANGUAGES for x in (F.lit(lang), F.lit(float(totals.get(lang, 0))))])
    d = F.log((F.col("n") + 1) / (total_col[F.col("lang")] + F.lit(float(v)))) - floor_col[F.col("lang")]
    grams = counts.groupBy("gram").agg(*[F.sum(F.when(F.col("lang") == lang, d)).alias(f"d_{lang}") for lang in LANGUAGES])
    return LanguageProfiles(grams=grams, floor=floor, log_prior=log_prior)


def detect(profiles: LanguageProfiles, docs: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """``(id, lang)``: the most likely known language; null when the text has no letter.

    Trigrams are exploded per row and joined to the profile; the per-language
    sums are combined map-side, since a document's trigrams sit in the same
    partition, so at most one partial row per document crosses the shuffle.
    """
    # The trigram list is projected once; exploding it in the same select as
    # its size would rebuild the whole list for every exploded row.
    grams = docs.select(id_col, trigrams(text_col).alias("_g"))
    exploded = grams.select(id_col, F.size("_g").alias("k"), F.explode_outer("_g").alias("gram"))
    joined = exploded.join(profiles.grams, "gram", "left")
    sums = joined.groupBy(id_col).agg(
        F.max("k").alias("k"),
        *[F.sum(f"d_{lang}").alias(f"_s_{lang}") for lang in LANGUAGES])
    scores = []
    for lang in LANGUAGES:
        prior = profiles.log_prior[lang]
        if prior is None:
            continue
        s = F.coalesce(F.col(f"_s_{lang}"), F.lit(0.0)) + F.col("k") * F.lit(profiles.floor[lang]) + F.lit(prior)
        scores.append(F.struct(F.round(s, 9).alias("score"), F.lit(lang).alias("lang")))
    best = F.array_max(F.array(*[F.struct(x["score"].alias("score"), (-F.ascii(x["lang"])).alias("tie"),
                                          x["lang"].alias("lang")) for x in scores]))
    return sums.select(id_col, F.when(F.col("k") > 0, best["lang"]).alias("lang"))
