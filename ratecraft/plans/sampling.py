"""Labels, splits and the star-balanced Charlotte sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions import labels as L
from ratecraft.operators import business as biz
from ratecraft.operators import sampling as S
from ratecraft.session import output_folder
from ratecraft.sources.csv_files import read_csv, write_csv
from ratecraft.sources.tables import read_table

SAMPLE_CITY = "Charlotte"
SAMPLE_PER_STAR = 14000


def label_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Five-class and three-class label of every distinct review."""
    rev = read_table(spark, folder, "review").select("review_id", "stars").distinct()
    return rev.select("review_id", L.label5("stars").alias("label5"), L.label3("stars").alias("label3"))


LABEL_REVIEWS_SQL = """
SELECT DISTINCT review_id,
       CASE WHEN stars BETWEEN 1 AND 5 THEN stars END AS label5,
       CASE WHEN stars IN (1, 2) THEN 1 WHEN stars = 3 THEN 2 WHEN stars IN (4, 5) THEN 3 END AS label3
FROM review"""


def distinct_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels present in the corpus, for three and five classes."""
    labels = label_reviews(spark, folder)
    both = labels.select(F.explode(F.array(
        F.struct(F.lit(5).alias("classes"), F.col("label5").alias("label")),
        F.struct(F.lit(3).alias("classes"), F.col("label3").alias("label")))).alias("x")).select("x.*")
    return both.where(F.col("label").isNotNull()).distinct()


DISTINCT_LABELS_SQL = f"""
WITH l AS ({LABEL_REVIEWS_SQL})
SELECT DISTINCT 5 AS classes, label5 AS label FROM l WHERE label5 IS NOT NULL
UNION SELECT DISTINCT 3, label3 FROM l WHERE label3 IS NOT NULL"""


def split_reviews_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Hash split of every distinct review at training shares 0.8 and 0.999."""
    return S.weighted_split(read_table(spark, folder, "review"), (0.8, 0.999))


SPLIT_REVIEWS_WEIGHTED_SQL = """
WITH ids AS (SELECT DISTINCT review_id FROM review),
h AS (SELECT review_id, ('0x' || substr(md5('42:' || review_id), 1, 8))::BIGINT / 4294967296.0 AS u FROM ids)
SELECT review_id, f AS train_fraction, u, u >= f AS is_test FROM h, (VALUES (0.8::DOUBLE), (0.999::DOUBLE)) v(f)"""


def split_reviews_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly ceil(0.3 N) test reviews chosen by the seeded hash."""
    return S.exact_split(read_table(spark, folder, "review"), 0.3)


SPLIT_REVIEWS_EXACT_SQL = """
WITH ids AS (SELECT DISTINCT review_id FROM review),
h AS (SELECT review_id, ('0x' || substr(md5('42:' || review_id), 1, 8))::BIGINT AS h FROM ids),
r AS (SELECT review_id, row_number() OVER (ORDER BY h, review_id) AS pos, count(*) OVER () AS n FROM h)
SELECT review_id, pos > n - CAST(ceil(n * 3 / 10.0) AS BIGINT) AS is_test FROM r"""


def balanced_sample(business: DataFrame, review: DataFrame, city: str = SAMPLE_CITY,
                    per_star: int = SAMPLE_PER_STAR) -> DataFrame:
    """The ``per_star`` shortest reviews of each star among one city's restaurant reviews."""
    rows = biz.restaurant_reviews(review, business, ("stars", "text"), cities=[city])
    rows = (rows.where(F.col("text").isNotNull())
            .select("review_id", "stars", "text", F.length("text").cast("int").alias("review_length")))
    return S.smallest_per_group(rows, "stars", "review_length", "review_id", per_star)


def balanced_city_sample(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Star-balanced Charlotte sample, written as headed CSV and read back."""
    sample = balanced_sample(read_table(spark, folder, "business"), read_table(spark, folder, "review"))
    path = out_dir or output_folder(spark, "balanced_city_sample")
    write_csv(sample.select("review_id", "stars", "text", "review_length"), path)
    schema = T.StructType([T.StructField("review_id", T.StringType()), T.StructField("stars", T.IntegerType()),
                           T.StructField("text", T.StringType()), T.StructField("review_length", T.IntegerType())])
    return read_csv(spark, path, schema)


BALANCED_CITY_SAMPLE_SQL = """
WITH shops AS (SELECT DISTINCT business_id FROM business
               WHERE coalesce(list_contains(categories, 'Restaurants'), false) AND city = 'Charlotte'),
r AS (SELECT DISTINCT review_id, stars, text FROM review
      WHERE business_id IN (SELECT business_id FROM shops) AND text IS NOT NULL),
k AS (SELECT review_id, stars, text, CAST(length(text) AS INTEGER) AS review_length,
             row_number() OVER (PARTITION BY stars ORDER BY length(text), review_id) AS rn FROM r)
SELECT review_id, stars, text, review_length FROM k WHERE rn <= 14000"""


def longest_per_star(spark: SparkSession, folder: str) -> DataFrame:
    """The two longest reviews of each star within the balanced sample."""
    sample = balanced_sample(read_table(spark, folder, "business"), read_table(spark, folder, "review"))
    top = S.top_per_group(sample, "stars", [F.col("review_length").desc(), F.col("review_id").asc()], 2)
    return top.select("review_id", "stars", "review_length", F.col("place").cast("int"))


LONGEST_PER_STAR_SQL = f"""
WITH s AS ({BALANCED_CITY_SAMPLE_SQL}),
k AS (SELECT review_id, stars, review_length,
             CAST(row_number() OVER (PARTITION BY stars ORDER BY review_length DESC, review_id) AS INTEGER) AS place
      FROM s)
SELECT * FROM k WHERE place <= 2"""


def slice_reviews(spark: SparkSession, folder: str, start: int = 100, stop: int = 104) -> DataFrame:
    """Rows 100 to 104 of the balanced sample in (stars, length, id) order."""
    sample = balanced_sample(read_table(spark, folder, "business"), read_table(spark, folder, "review"))
    order = [F.col("stars").asc(), F.col("review_length").asc(), F.col("review_id").asc()]
    return S.slice_positions(sample, order, start, stop).select("position", "review_id", "stars", "review_length")


SLICE_REVIEWS_SQL = f"""
WITH s AS ({BALANCED_CITY_SAMPLE_SQL}),
k AS (SELECT row_number() OVER (ORDER BY stars, review_length, review_id) - 1 AS position,
             review_id, stars, review_length FROM s)
SELECT * FROM k WHERE position BETWEEN 100 AND 104"""
