"""Rating new reviews with the three trained models.

The models are trained once from the cleaned corpus and kept as tables:
Naive Bayes (5 classes, smoothing 1, trained on the 0.8 hash split), the
nearest-neighbour corpus (every review, ``k = max(1, floor(sqrt(N)) - 15)``)
and logistic regression (vocabulary, IDF and 5-class coefficients fitted on
the exact 0.7 split). New texts are cleaned the same way and rated without
refitting anything, in batch or one micro-batch at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import corpus as C
from ratecraft.operators import features as FT
from ratecraft.operators import logistic as LR
from ratecraft.operators import naive_bayes as NB
from ratecraft.plans import knn as KP
from ratecraft.plans import logistic as LP
from ratecraft.plans.corpus_cache import labelled_corpus
from ratecraft.plans.naive_bayes import split_long
from ratecraft.session import materialize
from ratecraft.sources import feed as FD
from ratecraft.sources.tables import read_table, stop_words


@dataclass
class RatingModels:
    spark: SparkSession
    stop_words: list[str]
    corpus: DataFrame
    n_corpus: int
    nb: NB.NaiveBayesModel
    tfidf: FT.TfidfModel
    logistic: LR.LogisticModel
    first: DataFrame | None = None

    @classmethod
    def train(cls, spark: SparkSession, folder: str) -> "RatingModels":
        words = stop_words(spark, folder)
        corpus = labelled_corpus(spark, folder)
        train, _ = split_long(corpus)
        nb = NB.fit(train.where(F.col("classes") == 5))
        setup = LP.setup(spark, folder)
        logistic = LR.fit(setup.train_design, setup.labels, setup.n_features)
        return cls(spark, words, corpus, corpus.count(), nb, setup.tfidf, logistic)

    def save(self, path: str) -> None:
        """Write every model table under ``path``; the ``meta`` table is written last.

        Stored models let a restarted stream rate with exactly the models it
        started with, even if the review table has grown since.
        """
        self.corpus.select("review_id", "clean_text", "label5").write.parquet(f"{path}/corpus")
        self.nb.classes.write.parquet(f"{path}/nb_classes")
        self.nb.words.write.parquet(f"{path}/nb_words")
        self.nb.vocabulary.write.parquet(f"{path}/nb_vocabulary")
        self.tfidf.vocabulary.write.parquet(f"{path}/tfidf_vocabulary")
        rows = [(c, lab, p, float(self.logistic.beta[i, p]))
                for i, (c, lab) in enumerate(self.logistic.labels) for p in range(self.logistic.beta.shape[1])]
        self.spark.createDataFrame(rows, "classes int, label int, place int, beta double") \
            .write.parquet(f"{path}/logistic_beta")
        meta = [(self.n_corpus, self.tfidf.n_docs, self.tfidf.ngram[0], self.tfidf.ngram[1],
                 list(self.tfidf.stop_words), list(self.stop_words))]
        self.spark.createDataFrame(
            meta, "n_corpus long, n_docs long, ngram_low int, ngram_high int, "
                  "tfidf_stop_words array<string>, stop_words array<string>").write.parquet(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModels":
        """Read models written by :meth:`save`."""
        meta = spark.read.parquet(f"{path}/meta").first()
        beta_rows = spark.read.parquet(f"{path}/logistic_beta").collect()
        labels = sorted({(r["classes"], r["label"]) for r in beta_rows})
        width = max(r["place"] for r in beta_rows) + 1
        index = {lab: i for i, lab in enumerate(labels)}
        beta = np.zeros((len(labels), width))
        for r in beta_rows:
            beta[index[(r["classes"], r["label"])], r["place"]] = r["beta"]
        nb = NB.NaiveBayesModel(classes=spark.read.parquet(f"{path}/nb_classes"),
                                words=spark.read.parquet(f"{path}/nb_words"),
                                vocabulary=spark.read.parquet(f"{path}/nb_vocabulary"))
        tfidf = FT.TfidfModel(vocabulary=spark.read.parquet(f"{path}/tfidf_vocabulary"), n_docs=meta["n_docs"],
                              stop_words=list(meta["tfidf_stop_words"]),
                              ngram=(meta["ngram_low"], meta["ngram_high"]))
        return cls(spark, list(meta["stop_words"]), spark.read.parquet(f"{path}/corpus"), meta["n_corpus"], nb,
                   tfidf, LR.LogisticModel(labels=labels, beta=beta))

    @classmethod
    def stored_or_trained(cls, spark: SparkSession, folder: str, path: str) -> "RatingModels":
        """Load the models stored below ``path``, training and storing them first if no run completed that."""
        from ratecraft.streaming.batches import complete_attempts, new_attempt

        done = complete_attempts(spark, path, marker="meta/_SUCCESS")
        stored = done[0] if done else new_attempt(path)
        if not done:
            cls.train(spark, folder).save(stored)
        return cls.load(spark, stored)

    def clean(self, deliveries: DataFrame) -> DataFrame:
        """``(feed_offset, review_id, clean_text)`` of ratable deliveries."""
        return C.clean_text(deliveries.select("feed_offset", "review_id", "text"), "text", self.stop_words) \
            .select("feed_offset", "review_id", "clean_text")

    def naive_bayes(self, cleaned: DataFrame) -> DataFrame:
        """``(feed_offset, rating_standard, rating_reference)``."""
        s = NB.scores(self.nb, cleaned, id_col="feed_offset", alphas=(1.0,), modes=("standard", "reference"),
                      classes=5)
        pred = NB.predict(s, id_col="feed_offset")
        return (pred.groupBy("feed_offset")
                .agg(F.max(F.when(F.col("mode") == "standard", F.col("predicted"))).alias("rating_standard"),
                     F.max(F.when(F.col("mode") == "reference", F.col("predicted"))).alias("rating_reference")))

    def knn(self, cleaned: DataFrame) -> DataFrame:
        """``(feed_offset, rating)`` against the whole corpus."""
        queries = cleaned.select(F.col("feed_offset").alias("query_id"), F.col("clean_text").alias("qtext"))
        if self.first is None:  # the same for all deliveries, so found once for all micro-batches
            self.first = KP.first_rows(self.corpus, self.n_corpus)
        return KP.rate_texts(self.corpus, queries, self.n_corpus, self.first).withColumnRenamed("query_id", "feed_offset")

    def logistic_rating(self, cleaned: DataFrame) -> DataFrame:
        """``(feed_offset, rating)`` with the stored vocabulary and 5-class coefficients."""
        return _five_class_ratings(self.logistic, self.tfidf, cleaned)

    def rate_all(self, cleaned: DataFrame) -> DataFrame:
        """``(feed_offset, review_id, nb_rating, knn_rating, lr_rating)`` for the rows of :meth:`clean`.

        Each model reads ``cleaned`` anew, so cache or store it first.
        """
        return (cleaned.select("feed_offset", "review_id")
                .join(self.naive_bayes(cleaned).select("feed_offset", F.col("rating_standard").alias("nb_rating")),
                      "feed_offset", "left")
                .join(self.knn(cleaned).withColumnRenamed("rating", "knn_rating"), "feed_offset", "left")
                .join(self.logistic_rating(cleaned).withColumnRenamed("rating", "lr_rating"), "feed_offset", "left"))


def _deliveries(spark, folder):
    return FD.ratable(FD.parse(read_table(spark, folder, "review_feed")))


def _cleaned(spark, folder):
    return C.clean_text(_deliveries(spark, folder).select("feed_offset", "review_id", "text"), "text",
                        stop_words(spark, folder)).select("feed_offset", "review_id", "clean_text")


def nb_rate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes ratings (both formulas) of every ratable new delivery."""
    corpus = labelled_corpus(spark, folder)
    train, _ = split_long(corpus)
    model = NB.fit(train.where(F.col("classes") == 5))
    cleaned = _cleaned(spark, folder)
    s = NB.scores(model, cleaned, id_col="feed_offset", alphas=(1.0,), modes=("standard", "reference"), classes=5)
    pred = NB.predict(s, id_col="feed_offset")
    wide = (pred.groupBy("feed_offset")
            .agg(F.max(F.when(F.col("mode") == "standard", F.col("predicted"))).alias("rating_standard"),
                 F.max(F.when(F.col("mode") == "reference", F.col("predicted"))).alias("rating_reference")))
    return cleaned.select("feed_offset", "review_id").join(wide, "feed_offset", "left")


def knn_rate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-neighbour rating of every ratable new delivery against the whole corpus."""
    corpus = labelled_corpus(spark, folder)
    cleaned = materialize(_cleaned(spark, folder))
    queries = cleaned.select(F.col("feed_offset").alias("query_id"), F.col("clean_text").alias("qtext"))
    rated = KP.rate_texts(corpus, queries).withColumnRenamed("query_id", "feed_offset")
    return cleaned.select("feed_offset", "review_id").join(rated, "feed_offset", "left")


def _five_class_ratings(model: LR.LogisticModel, tfidf: FT.TfidfModel, cleaned: DataFrame) -> DataFrame:
    """``(feed_offset, rating)`` of cleaned deliveries by a trained logistic model."""
    found = LR.predictions(model, FT.vectors(tfidf, cleaned, id_col="feed_offset"), ["feed_offset"])
    return found.where(F.col("classes") == 5).select("feed_offset", F.col("predicted").alias("rating"))


def _logistic_ratings(spark: SparkSession, folder: str, cleaned: DataFrame) -> DataFrame:
    """``(feed_offset, rating)`` of cleaned deliveries by the logistic model of the review table."""
    setup = LP.setup(spark, folder)
    model = LR.fit(setup.train_design, setup.labels, setup.n_features)
    return _five_class_ratings(model, setup.tfidf, cleaned)


def lr_rate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic rating of every ratable new delivery with the stored vocabulary and coefficients."""
    cleaned = _cleaned(spark, folder)
    return cleaned.select("feed_offset", "review_id").join(_logistic_ratings(spark, folder, cleaned), "feed_offset", "left")


def fill_missing_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """A rating, by the logistic model, for every new review that has text but no usable stars of its own."""
    unrated = FD.without_rating(read_table(spark, folder, "review"), FD.parse(read_table(spark, folder, "review_feed")))
    cleaned = materialize(C.clean_text(unrated, "text", stop_words(spark, folder)).select("feed_offset", "review_id", "clean_text"))
    return cleaned.select("review_id", "feed_offset").join(_logistic_ratings(spark, folder, cleaned), "feed_offset", "left") \
        .select("review_id", "feed_offset", "rating")
