"""Quality rules: repetition, and how far a text's characters and words stray from its language.

Everything runs as Spark SQL expressions over whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.tables import SPACE, read, stored

#: Frequent function words of each language whose word histogram is compared.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "with", "this", "be", "are"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "que", "qui", "dans", "un", "une"),
    "de": ("der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "nicht", "ist", "auf"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "del", "las", "por", "para", "una"),
}
#: Words of a repeated passage, and the least words of a text that passes.
WINDOW, LEAST_WORDS = 8, 20
#: Texts with fewer words are too short for their histograms to mean anything.
LEAST_COMPARED_WORDS = 50
#: Largest Jensen-Shannon distances (0 to 1) from the language's reference of a text that is kept.
#: Common words are about a fifth of a usual text, so one without any has a word distance near 0.33.
MOST_CLASS_DISTANCE, MOST_WORD_DISTANCE = 0.25, 0.25


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found at least twice in the text."""
    def covered(found: Column) -> Column:
        twice = F.filter(found, lambda w, k: (F.get(found, k - 1)["hash"] == w["hash"]) | (F.get(found, k + 1)["hash"] == w["hash"]))
        first = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(
            F.array_sort(F.transform(F.filter(twice, lambda w: w.isNotNull()), lambda w: w["at"])), first,
            lambda state, at: F.struct((state["words"] + at + WINDOW - F.greatest(at, state["end"])).alias("words"), (at + WINDOW).alias("end")),
            lambda state: state["words"])

    def judge(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(placed, covered)).otherwise(0)

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda k: F.xxhash64(F.slice(words, k, WINDOW)))
    return F.when(F.size(words) > WINDOW, let(hashes, judge)).otherwise(0).cast("long")


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts, character classes, and common and other words of every whole text; nulls count as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[\x00-\x60\x7B-\x7F]+", "  "), F.lit(" "))
    base = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), text.alias("text"), plain.alias("plain"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+", -1)).alias("words"))

    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace("text", pattern, "")).cast("long")

    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    lists = F.create_map(*(x for lang, words in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, words)))))

    def occurrences(word: Column) -> Column:
        alone = F.concat(F.lit(" "), word, F.lit(" "))
        without = F.replace(F.col("plain"), alone, F.lit(""))
        return ((F.octet_length("plain") - F.octet_length(without)) / F.octet_length(alone)).cast("double")

    def with_others(common: Column) -> Column:
        others = F.size("words") - F.aggregate(common, F.lit(0.0), lambda a, b: a + b)
        return F.concat(common, F.array(F.greatest(F.lit(0.0), others)))

    counts = base.select(
        "id", "lang", F.size("words").cast("long").alias("n_words"), left(SPACE + "+").alias("word_chars"),
        left(r"[^#*$%&|<>]+").alias("n_symbols"), let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"), F.length("text").cast("long").alias("n_chars"),
        left("[^0-9]+").alias("digits"), left("[^A-Z]+").alias("capitals"), left("[^a-z]+").alias("small"),
        left(r"[\x00-\x7F]+").alias("other_letters"),
        let(F.transform(F.try_element_at(lists, F.col("lang")), occurrences), with_others).alias("common"))
    known = F.col("word_chars") - F.col("n_symbols") - F.col("digits") - F.col("capitals") - F.col("small") - F.col("other_letters")
    classes = [F.col("n_chars") - F.col("word_chars"), "n_symbols", "digits", "capitals", "small", "other_letters", known]
    return counts.select("id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         F.array(*((F.col(c) if isinstance(c, str) else c).cast("double") for c in classes)).alias("classes"), "common")


def shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return let(total, lambda t: F.transform(counts, lambda c: F.when(t > 0, c / t).otherwise(0.0)))


def divergence(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance of two histograms of shares: 0 for equal, 1 for disjoint ones."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    both = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(both, F.lit(0.0), lambda a, b: a + b) / 2))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Judge every whole text by repetition and by its distance from its language.

    A language's reference is the mean histogram of its documents that pass the
    base rules (``base_failed`` is false), over the whole table. A document is
    kept if it passes them and, where it is long enough to tell, lies near its
    reference. Documents of languages without a word list are compared by
    characters alone; a null language is one of its own.

    Null and empty texts have no words and fail. Repeated rows are judged each;
    an empty table gives no rows; other columns are ignored.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # Read twice below: once for the references, once to judge.
    judged = stored(text_statistics(docs, id_col, text_col, lang_col).withColumn("base_failed", failed), "text_statistics")

    def mean(column: str, size: int) -> Column:
        return F.array(*(F.avg(F.get(shares(F.col(column)), F.lit(k))) for k in range(size)))

    references = judged.filter(~F.col("base_failed")).groupBy(F.col("lang").alias("of_lang")).agg(
        mean("classes", 7).alias("usual_classes"), mean("common", 13).alias("usual_common"))
    compared = judged.join(references, F.col("lang").eqNullSafe(F.col("of_lang")), "left").select(
        "*", F.when(F.col("n_words") >= LEAST_COMPARED_WORDS, divergence(shares(F.col("classes")), F.col("usual_classes"))).alias("class_distance"),
        F.when(F.col("n_words") >= LEAST_COMPARED_WORDS, divergence(shares(F.col("common")), F.col("usual_common"))).alias("word_distance"))
    near = (F.coalesce("class_distance", F.lit(0.0)) <= MOST_CLASS_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= MOST_WORD_DISTANCE)
    return compared.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", (~F.col("base_failed") & near).alias("kept"), "class_distance", "word_distance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return judge_quality(read(spark, folder, "documents"))
