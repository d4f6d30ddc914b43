"""Naive Bayes jobs: class statistics, likelihoods, scores, predictions and accuracy.

Training rows are the distinct cleaned reviews whose hash fraction is below
0.8; the rest are test rows. Both class counts (5 and 3) are trained and
scored together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import naive_bayes as NB
from ratecraft.operators.corpus import with_labels
from ratecraft.operators.evaluation import accuracy
from ratecraft.plans.corpus_cache import labelled_corpus
from ratecraft.sources.tables import read_table

TRAIN_FRACTION = 0.8


def split_long(corpus: DataFrame, train_fraction: float = TRAIN_FRACTION, text_col: str = "clean_text"):
    """Long-format training and test rows of a labelled corpus."""
    rows = NB.long_labels(corpus, text_col=text_col, keep=("u",))
    return (rows.where(F.col("u") < train_fraction).drop("u"),
            rows.where(F.col("u") >= train_fraction).drop("u"))


def _fitted(spark, folder):
    corpus = labelled_corpus(spark, folder)
    train, test = split_long(corpus)
    return corpus, NB.fit(train), train, test


def class_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Unsmoothed share of training reviews per class, for three and five classes."""
    reviews = read_table(spark, folder, "review").select("review_id", "stars").distinct()
    train, _ = split_long(with_labels(reviews), text_col="stars")  # labels need no text
    counts = train.groupBy("classes", "label").agg(F.count("*").cast("bigint").alias("rows"))
    totals = counts.groupBy("classes").agg(F.sum("rows").alias("total"))
    return counts.join(totals, "classes").select("classes", "label", "rows", (F.col("rows") / F.col("total")).alias("prior"))


def class_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word within each rating class of the training set."""
    _, model, _, _ = _fitted(spark, folder)
    return model.words.select("classes", "label", "word", "n")


def class_vocabulary_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per class: training reviews, distinct words, tokens and the overall vocabulary."""
    _, model, _, _ = _fitted(spark, folder)
    return model.classes.select("classes", "label", "rows", "distinct_words", "tokens", "vocabulary")


def nb_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed word likelihoods per class under both formulas, smoothing 1."""
    _, model, _, _ = _fitted(spark, folder)
    return NB.likelihoods(model, 1.0)


def _test_docs(test: DataFrame) -> DataFrame:
    return test.select("review_id", "clean_text").distinct()


def nb_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 score of each test review for each class, both formulas, smoothing 1."""
    _, model, _, test = _fitted(spark, folder)
    s = NB.scores(model, _test_docs(test), alphas=(1.0,), modes=("reference", "standard"))
    return s.select("classes", "mode", "review_id", "label", "score")


def _predictions(model, test, modes, alphas=NB.ALPHAS) -> DataFrame:
    return NB.predictions(model, _test_docs(test), test, alphas=alphas, modes=modes)


def nb_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted rating of each test review for smoothing 1 to 5, both formulas."""
    _, model, _, test = _fitted(spark, folder)
    pred = _predictions(model, test, ("reference", "standard"))
    return pred.select("classes", "mode", "alpha", "review_id", "label", "predicted")


def naive_bayes_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy for smoothing 1 to 5, three and five classes, both formulas (20 rows).

    The corpus is cleaned once; one scoring pass covers all twenty runs.
    """
    _, model, _, test = _fitted(spark, folder)
    pred = _predictions(model, test, ("reference", "standard"))
    return accuracy(pred, ["classes", "mode", "alpha"])


def nb_unseen_word_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Standard-formula accuracy when test words unseen in training are smoothed."""
    _, model, _, test = _fitted(spark, folder)
    pred = _predictions(model, test, ("smooth",))
    return accuracy(pred, ["classes", "alpha"])


def accuracy_at(model, test, mode: str = "standard", alpha: float = 1.0) -> DataFrame:
    """``(classes, correct, total, accuracy)`` of one mode and smoothing value."""
    pred = _predictions(model, test, (mode,), alphas=(alpha,))
    return accuracy(pred, ["classes"])
