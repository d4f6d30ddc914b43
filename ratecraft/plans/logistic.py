"""Logistic rating jobs: word-pair TF-IDF features and one-vs-rest training.

Test rows are the last ceil(0.3 N) reviews in (hash, id) order; the TF-IDF
vocabulary is fitted on the training rows only, and coefficients are trained
for every label present in the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import features as FT
from ratecraft.operators import logistic as LR
from ratecraft.operators import naive_bayes as NB
from ratecraft.operators.evaluation import accuracy
from ratecraft.operators.sampling import exact_split_condition
from ratecraft.plans.corpus_cache import labelled_corpus
from ratecraft.session import output_folder
from ratecraft.sources.tables import stop_words

TEST_SHARE = 0.3


@dataclass
class LogisticSetup:
    corpus: DataFrame        # labelled corpus with is_test
    tfidf: FT.TfidfModel
    rows: DataFrame          # (review_id, places, weights) for every review
    labels: list[tuple[int, int]]
    train_labels: DataFrame  # (review_id, classes, label) of training rows
    test_labels: DataFrame   # (review_id, label5, label3) of test rows
    train_design: DataFrame  # (classes, label, places, weights)
    n_features: int


def setup(spark: SparkSession, folder: str, ngram: tuple[int, int] = (2, 2)) -> LogisticSetup:
    corpus = labelled_corpus(spark, folder)
    corpus = corpus.withColumn("is_test", exact_split_condition(corpus, TEST_SHARE))
    words = stop_words(spark, folder)
    train_docs = corpus.where(~F.col("is_test")).select("review_id", "clean_text")
    tfidf = FT.fit(train_docs, words, ngram)
    rows = FT.vectors(tfidf, corpus).cache()
    long = NB.long_labels(corpus, keep=("is_test",))
    labels = NB.trained_labels(long.select("classes", "label").distinct())
    train_labels = long.where(~F.col("is_test")).select("review_id", "classes", "label")
    test_labels = corpus.where(F.col("is_test")).select("review_id", "label5", "label3")
    train_design = LR.design(rows, train_labels)
    n_features = tfidf.vocabulary.count()
    return LogisticSetup(corpus, tfidf, rows, labels, train_labels, test_labels, train_design, n_features)


def _fit(s: LogisticSetup, steps: int = LR.STEPS) -> LR.LogisticModel:
    return LR.fit(s.train_design, s.labels, s.n_features, steps=steps)


def ngram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each adjacent word pair in each cleaned review."""
    corpus = labelled_corpus(spark, folder)
    return FT.ngram_counts(FT.ngram_terms(corpus, stop_words(spark, folder)))


def _fitted_counts(spark, folder):
    corpus = labelled_corpus(spark, folder)
    corpus = corpus.withColumn("is_test", exact_split_condition(corpus, TEST_SHARE))
    train = corpus.where(~F.col("is_test")).select("review_id", "clean_text")
    n_docs = train.count()
    return FT.term_frequencies(train, stop_words(spark, folder)), n_docs


def prune_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Word-pair terms found in at most 90% of the fitted reviews."""
    freqs, n_docs = _fitted_counts(spark, folder)
    return FT.prune_frequent(freqs, n_docs).select("term", "df", "total")


def top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 500-term vocabulary with smoothed IDF."""
    freqs, n_docs = _fitted_counts(spark, folder)
    return FT.top_terms(FT.prune_frequent(freqs, n_docs), n_docs)


def tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-length TF-IDF weights of every review over the fitted vocabulary."""
    corpus = labelled_corpus(spark, folder)
    corpus = corpus.withColumn("is_test", exact_split_condition(corpus, TEST_SHARE))
    words = stop_words(spark, folder)
    model = FT.fit(corpus.where(~F.col("is_test")).select("review_id", "clean_text"), words)
    return FT.transform(model, corpus.select("review_id", "clean_text")).select("review_id", "term", "weight")


def lr_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient at zero coefficients per class count, label and term (null term: intercept)."""
    s = setup(spark, folder)
    grad = LR.gradient(s.train_design, s.labels, np.zeros((len(s.labels), s.n_features + 1)), s.n_features)
    table = LR.LogisticModel(s.labels, grad).table(spark, s.tfidf.vocabulary)
    return table.withColumnRenamed("beta", "gradient")


def lr_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients after ten full-batch ascent steps of 0.001 from zero."""
    s = setup(spark, folder)
    return _fit(s).table(spark, s.tfidf.vocabulary)


def _test_predictions(s: LogisticSetup, model: LR.LogisticModel) -> DataFrame:
    """``(review_id, classes, predicted, label)`` of every labelled test row."""
    pred = LR.predictions(model, s.rows.join(s.test_labels, "review_id"), ["review_id", "label5", "label3"])
    label = F.when(F.col("classes") == 5, F.col("label5")).otherwise(F.col("label3"))
    return pred.select("review_id", "classes", "predicted", label.alias("label")).where(F.col("label").isNotNull())


def lr_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted rating of each test review: the class with the largest margin."""
    s = setup(spark, folder)
    pred = _test_predictions(s, _fit(s))
    return pred.select("classes", "review_id", "label", "predicted")


def logistic_rating_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Test accuracy of one-vs-rest logistic regression for three and five classes.

    The fitted vocabulary and coefficients are written as Parquet tables
    under the output folder for later rating.
    """
    s = setup(spark, folder)
    model = _fit(s)
    path = out_dir or output_folder(spark, "logistic_rating_job")
    s.tfidf.vocabulary.write.parquet(f"{path}/vocabulary")
    model.table(spark, s.tfidf.vocabulary).write.parquet(f"{path}/coefficients")
    return accuracy(_test_predictions(s, model), ["classes"])


def logistic_ngram_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy with word pairs only against single words plus word pairs."""
    parts = []
    for ngram, name in (((2, 2), "2,2"), ((1, 2), "1,2")):
        s = setup(spark, folder, ngram)
        acc = accuracy(_test_predictions(s, _fit(s)), ["classes"])
        parts.append(acc.select(F.lit(name).alias("ngram"), "*"))
        s.rows.unpersist()
    return parts[0].unionByName(parts[1])


def lr_library_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the library's (MLlib) unregularised logistic regression on the same split and features.

    Features are built with the fitted vocabulary as sparse vectors: counts
    over the vocabulary, multiplied by the IDF vector, scaled to unit length.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
    from pyspark.ml.linalg import Vectors

    corpus = labelled_corpus(spark, folder)
    corpus = corpus.withColumn("is_test", exact_split_condition(corpus, TEST_SHARE))
    words = stop_words(spark, folder)
    tfidf = FT.fit(corpus.where(~F.col("is_test")).select("review_id", "clean_text"), words)
    vocab = tfidf.vocabulary.orderBy("place").select("term", "idf").collect()
    terms = FT.ngram_terms(corpus, words).join(corpus.select("review_id", "label5", "label3", "is_test"), "review_id")
    if not vocab:
        vocab_terms, idf = ["\u0000"], [0.0]
    else:
        vocab_terms, idf = [r["term"] for r in vocab], [float(r["idf"]) for r in vocab]
    counted = CountVectorizerModel.from_vocabulary(vocab_terms, inputCol="terms", outputCol="tf").transform(terms)
    weighted = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="tf", outputCol="raw").transform(counted)
    data = Normalizer(p=2.0, inputCol="raw", outputCol="features").transform(weighted).cache()
    parts = []
    for classes, col in ((5, "label5"), (3, "label3")):
        labelled = data.where(F.col(col).isNotNull()).withColumn("label", F.col(col).cast("double"))
        model = LogisticRegression(regParam=0.0, maxIter=100, family="multinomial", standardization=False) \
            .fit(labelled.where(~F.col("is_test")))
        pred = model.transform(labelled.where(F.col("is_test")))
        pred = pred.select(F.lit(classes).alias("classes"), F.col("label").cast("int").alias("label"),
                           F.col("prediction").cast("int").alias("predicted"))
        parts.append(accuracy(pred, ["classes"]))
    return parts[0].unionByName(parts[1]).select(F.lit("mllib_logistic").alias("model"), "*")
