"""Jobs that resume: unfinished output is never read, and nothing is lost or repeated.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ratecraft.operators import knn as K
from ratecraft.operators import sampling as S
from ratecraft.plans.corpus_cache import labelled_corpus
from ratecraft.session import lasting_folder
from ratecraft.sources.tables import REVIEW_SCHEMA, STOPWORD_SCHEMA
from ratecraft.streaming import batches as B


def test_replay_after_half_written_batch_repeats_nothing(spark, scratch):
    table = os.path.join(scratch, "half", "ratings")
    rows = spark.range(4)
    rows.limit(2).write.parquet(B.new_attempt(f"{table}/batch_id=0"))
    unfinished = next(os.scandir(f"{table}/batch_id=0")).path
    os.remove(f"{unfinished}/_SUCCESS")  # as if the run had stopped before its commit
    assert B.read_batches(spark, table, rows.schema).count() == 0
    for _ in range(2):
        B.write_batch(rows, table, 0)
    B.write_batch(spark.range(4, 6), table, 1)
    assert sorted(r.id for r in B.read_batches(spark, table, rows.schema).collect()) == list(range(6))
    assert sorted(r.id for r in B.read_batches(spark, table, rows.schema, before=1).collect()) == list(range(4))


def test_resuming_jobs_keep_their_folder(spark):
    assert lasting_folder(spark, "job", "a", "b") == lasting_folder(spark, "job", "a", "b")
    assert lasting_folder(spark, "job", "a", "b") != lasting_folder(spark, "job", "a", "c")
    assert spark.sparkContext.applicationId not in lasting_folder(spark, "job", "a")


def test_half_saved_models_are_trained_again(spark, scratch, monkeypatch):
    from ratecraft.plans.rating import RatingModels

    path = os.path.join(scratch, "half_models")
    spark.range(1).write.parquet(f"{B.new_attempt(path)}/corpus")  # a run that stopped after its first table
    trained = []

    class Trained:
        def save(self, target):
            trained.append(target)
            spark.range(1).write.parquet(f"{target}/meta")

    monkeypatch.setattr(RatingModels, "train", classmethod(lambda cls, spark, folder: Trained()))
    monkeypatch.setattr(RatingModels, "load", classmethod(lambda cls, spark, stored: stored))
    first = RatingModels.stored_or_trained(spark, "unused", path)
    again = RatingModels.stored_or_trained(spark, "unused", path)
    assert len(trained) == 1 and first == trained[0]
    assert again.removeprefix("file:") == first


def _review(spark, ids):
    return spark.createDataFrame([(i, "u", "b", 5, None, "good food", 0, 0, 0) for i in ids], REVIEW_SCHEMA)


def test_corpus_follows_new_reviews(spark, scratch):
    folder = os.path.join(scratch, "growing")
    spark.createDataFrame([("the",)], STOPWORD_SCHEMA).write.parquet(f"{folder}/stopword.parquet")
    _review(spark, ["a", "b"]).write.parquet(f"{folder}/review.parquet")
    assert labelled_corpus(spark, folder).count() == 2
    _review(spark, ["c"]).write.mode("append").parquet(f"{folder}/review.parquet")
    assert sorted(r.review_id for r in labelled_corpus(spark, folder).collect()) == ["a", "b", "c"]


def test_many_tied_rows_are_cut_exactly(spark):
    rows = spark.range(5000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 2).alias("star"), F.lit(7).alias("len"))
    got = S.smallest_per_group(rows, "star", "len", "key", 1500).collect()
    for star in (0, 1):
        expected = sorted(str(i) for i in range(5000) if i % 2 == star)[:1500]
        assert sorted(r.key for r in got if r.star == star) == expected


def test_first_training_rows_beyond_a_thousand(spark):
    train = spark.range(3000).select(F.col("id").alias("train_id"), F.lit("same").alias("ttext"), F.lit(5).alias("label5"))
    first = K.first_rows(train, 1500)
    assert sorted((r.gpos, r.train_id) for r in first.collect()) == [(i + 1, i) for i in range(1500)]


def test_votes_and_ties(spark):
    rows = spark.createDataFrame([(1, 1, 3), (1, 2, 5), (1, 3, 5), (1, 4, 3), (1, 5, 5)], "query_id int, rank int, label5 int")
    got = {r.k: r.predicted for r in K.vote(rows, [1, 3, 4, 5], "label5").collect()}
    assert got == {1: 3, 3: 5, 4: 3, 5: 5}  # two votes each at 4: the label of the nearest row wins
