"""Toxicity examples are merged only if they are copies, and all words of a text count."""

from __future__ import annotations

from ratecraft.llm.toxicity import fit, score_toxicity

# Made up for the tests: "grobble" and "snarf" stand for insults. All examples share "in", "the" and "of".
TOXIC = [f"in the of grobble snarf t{k} u{k}" for k in range(30)]
CLEAN = [f"in the of c{k} d{k} e{k}" for k in range(60)]


def fitted(spark, *others):
    docs = spark.createDataFrame(list(enumerate([*TOXIC, *CLEAN, TOXIC[0], *others])), "id long, text string")
    return docs, fit(docs, spark.createDataFrame([(k, int(k < 30 or k == 90)) for k in range(91)], "id long, toxic int"))


def test_only_copies_are_merged(spark):
    assert len(fitted(spark)[1].label) == 30  # every example with an indexed term but the copy


def test_all_words_of_a_text_count(spark):
    long = "grobble " + " ".join(f"w{k}" for k in range(3000))
    docs, index = fitted(spark, long, "You grobble snarf")
    scores = {r.id: r.score for r in score_toxicity(docs, index, "id").collect()}
    assert scores[91] < 0.5 < scores[92] and min(scores[k] for k in range(30)) > 0.5
