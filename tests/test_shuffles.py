"""Steps over a review's own words count them where they lie, instead of shuffling each word of each review."""

import pytest

from ratecraft.operators import corpus as C
from ratecraft.operators import features as FT
from ratecraft.operators import naive_bayes as NB
from ratecraft.operators.held_out import held_out_scores


@pytest.fixture(scope="module")
def reviews(spark):
    rows = [("a", 5, 0, "good food good food good"), ("b", 1, 1, "bad food"), ("c", 1, 2, ""), ("d", 5, 3, "good")]
    return spark.createDataFrame(rows, "review_id string, label int, fold int, clean_text string")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_pairs_are_counted_without_a_shuffle(reviews):
    counts = FT.ngram_counts(FT.ngram_terms(reviews, ["the"]))
    assert "Exchange" not in _plan(counts)
    assert sorted(map(tuple, counts.collect())) == [("a", "food good", 2), ("a", "good food", 2), ("b", "bad food", 1)]


def test_words_are_shuffled_by_word_only(reviews):
    counts = C.word_counts(reviews)
    assert _plan(counts).count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, counts.collect())) == [("bad", 1, 1), ("food", 3, 2), ("good", 4, 2)]


def test_scores_shuffle_sums_by_review_only(reviews):
    model = NB.fit(reviews.selectExpr("review_id", "5 AS classes", "label", "clean_text"))
    plan = _plan(NB.scores(model, reviews)).split("InMemoryTableScan")[0]
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_held_out_scores_shuffle_sums_by_review_only(reviews):
    plan = _plan(held_out_scores(reviews, [1, 5])).split("InMemoryTableScan")[0]
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_variants_lie_side_by_side_once_a_review(spark):
    review = spark.createDataFrame([("a", 5, "The mice, running"), ("a", 5, "The mice, running"), ("b", 1, None)],
                                   "review_id string, stars int, text string")
    lemma = spark.createDataFrame([("mice", "mouse")], "word string, lemma string")
    got = sorted(map(tuple, C.variant_texts(review, ["the"], lemma).collect()))
    assert got == [("a", 5, "mice running", "mouse running", "mous run", "mice run"), ("b", 1, "", "", "", "")]
