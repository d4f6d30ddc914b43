"""Comparisons of the rating models: across models, cities and preprocessing variants.

Every comparison reuses the jobs' own definitions of split, labels and
model, so a row here equals the matching row of the job it summarises.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.operators import corpus as C
from ratecraft.operators import grouped as G
from ratecraft.operators import naive_bayes as NB
from ratecraft.operators.evaluation import accuracy, rank_models
from ratecraft.operators.held_out import held_out_predictions, held_out_scores
from ratecraft.plans import knn as KP
from ratecraft.plans import logistic as LP
from ratecraft.plans import naive_bayes as NP
from ratecraft.plans import reports
from ratecraft.plans.corpus_cache import labelled_corpus
from ratecraft.session import materialize, output_folder
from ratecraft.sources.tables import read_table, stop_words


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of each model for three and five classes, ranked within the class count.

    Naive Bayes at smoothing 1 in both formulas, nearest neighbours at the
    smallest neighbour count of its sweep, and logistic regression; each
    model keeps its own split. The cleaned corpus is built once, then the
    three jobs are submitted from separate driver threads so their stages
    share the cluster; each returns a handful of accuracy rows.
    """
    from concurrent.futures import ThreadPoolExecutor

    labelled_corpus(spark, folder)

    def naive_bayes_rows():
        return (NP.naive_bayes_rating_job(spark, folder).where(F.col("alpha") == 1.0)
                .select(F.concat(F.lit("nb_"), F.col("mode")).alias("model"), "classes", "correct", "total",
                        "accuracy").collect())

    def knn_rows():
        knn = KP.knn_rating_job(spark, folder)
        smallest = knn.groupBy("classes").agg(F.min("k").alias("k"))
        return knn.join(smallest, ["classes", "k"]).select(F.lit("knn").alias("model"), "classes", "correct",
                                                            "total", "accuracy").collect()

    def logistic_rows():
        return LP.logistic_rating_job(spark, folder).select(F.lit("logistic").alias("model"), "classes", "correct",
                                                            "total", "accuracy").collect()

    with ThreadPoolExecutor(max_workers=3) as pool:
        futures = [pool.submit(job) for job in (naive_bayes_rows, knn_rows, logistic_rows)]
        rows = [tuple(r) for f in futures for r in f.result()]
    schema = "model string, classes int, correct bigint, total bigint, accuracy double"
    results = spark.createDataFrame([(m, int(c), int(n), int(t), a) for m, c, n, t, a in rows], schema)
    return rank_models(results)


def rating_confusion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Test reviews of each compared model by true and predicted rating, with their share of the true rating."""
    nb = NP.nb_predict(spark, folder).where(F.col("alpha") == 1.0).withColumn("model", F.concat(F.lit("nb_"), F.col("mode")))
    knn = KP.knn_predict(spark, folder).withColumn("model", F.lit("knn"))
    knn = knn.join(knn.agg(F.min("k").alias("k")), "k")
    logistic = LP.lr_predict(spark, folder).withColumn("model", F.lit("logistic"))
    columns = ["model", "classes", "label", "predicted"]
    counts = _union([p.select(*columns) for p in (nb, knn, logistic)]).where("label is not null").groupBy(*columns).agg(F.count("*").alias("reviews"))
    # One row per pair of ratings, so the window is small.
    share = F.col("reviews") / F.sum("reviews").over(Window.partitionBy("model", "classes", "label"))
    return counts.withColumn("share", share)


def flag_mismatched_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews rated bad whose text reads as good, or the reverse, judged by models that never saw them.

    Reviews are dealt into five folds by the hash of their id. ``margin`` is how
    far the log10 score of the predicted rating lies above that of the given one.
    """
    corpus = labelled_corpus(spark, folder).where("label3 is not null")
    rows = corpus.select("review_id", "clean_text", F.col("label3").alias("label"), F.floor(F.col("u") * 5).cast("int").alias("fold"))
    found = held_out_predictions(held_out_scores(rows, [1, 2, 3])).where("abs(predicted - own_label) = 2")
    return found.join(corpus.select("review_id", "stars"), "review_id").select(
        "review_id", "stars", F.col("own_label").alias("label3"), "predicted", "margin")


def _standard_accuracy(corpus: DataFrame) -> DataFrame:
    """Naive Bayes accuracy (standard formula, smoothing 1) of one labelled corpus on its 0.8 hash split."""
    train, test = NP.split_long(corpus)
    model = NB.fit(train)
    try:
        return _collected(NP.accuracy_at(model, test, "standard", 1.0))
    finally:
        model.unpersist()


def _collected(df: DataFrame) -> DataFrame:
    """A tiny result (one row per class count) computed now, so its model can be released."""
    spark = df.sparkSession
    return spark.createDataFrame(df.collect(), df.schema)


def _by_class_count(acc: DataFrame, column: str, value: str) -> DataFrame:
    """Rows for both class counts, with null accuracy where a class count had no test rows."""
    spark = acc.sparkSession
    counts = spark.createDataFrame([(5,), (3,)], "classes int")
    filled = counts.join(acc, "classes", "left").fillna(0, subset=["correct", "total"])
    return filled.select(F.lit(value).alias(column), F.col("classes").cast("int").alias("classes"),
                         F.col("correct").cast("bigint").alias("correct"),
                         F.col("total").cast("bigint").alias("total"),
                         F.try_divide(F.col("correct").cast("double"), F.col("total")).alias("accuracy"))


def _city_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned, labelled reviews of the cities' extracts, which are written once and read back."""
    extracts = reports.write_city_extracts(spark, folder)
    cleaned = C.clean_text(extracts, "text", stop_words(spark, folder)) \
        .select("city", "review_id", "stars", "clean_text").distinct()
    return materialize(C.with_labels(cleaned))


def city_naive_bayes_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes trained and tested within each city's extract of restaurant reviews."""
    corpus = _city_corpus(spark, folder)
    parts = [_by_class_count(_standard_accuracy(corpus.where(F.col("city") == city)), "city", city)
             for city in reports.EXTRACT_CITIES]
    return _union(parts)


def city_logistic_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression trained and tested within each city's extract, all cities in the same passes.

    Every city has a row for three and five classes; its accuracy is null if there
    are no test reviews.
    """
    corpus = G.with_exact_split(_city_corpus(spark, folder), "city", LP.TEST_SHARE)
    rows = materialize(G.tfidf_rows(corpus, "city", stop_words(spark, folder)))
    found = accuracy(G.logistic_predictions(rows, "city"), ["city", "classes"])
    wanted = spark.createDataFrame([(city, classes) for city in reports.EXTRACT_CITIES for classes in (3, 5)], "city string, classes int")
    return wanted.join(found, ["city", "classes"], "left").fillna(0, subset=["correct", "total"])


def variant_naive_bayes_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes accuracy for each of the four preprocessing variants, on the same hash split."""
    texts = C.variant_texts(read_table(spark, folder, "review"), stop_words(spark, folder), read_table(spark, folder, "lemma"))
    # Stored by column, so each variant's model reads its own text only.
    path = output_folder(spark, "variant_texts")
    texts.write.parquet(path)
    corpus = C.with_labels(spark.read.schema(texts.schema).parquet(path))
    parts = [_by_class_count(_standard_accuracy(corpus.withColumn("clean_text", F.col(v))), "variant", v) for v in C.VARIANTS]
    return _union(parts)
