"""Restaurant reports: the join, city rankings, extracts and counts.

Each ``*_SQL`` constant states the same result in plain SQL over tables named
like the inputs; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.operators import business as biz
from ratecraft.session import output_folder
from ratecraft.sources.csv_files import read_csv, write_csv
from ratecraft.sources.tables import read_table

EXTRACT_CITIES = ["Las Vegas", "Charlotte", "Phoenix", "Pittsburgh"]

_SHOPS_SQL = """shops AS (
  SELECT DISTINCT business_id, name, city, categories FROM business
  WHERE coalesce(list_contains(categories, 'Restaurants'), false))"""


def restaurant_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct businesses that are restaurants under the whole-element test."""
    return biz.restaurants(read_table(spark, folder, "business"))


RESTAURANT_BUSINESSES_SQL = f"""WITH {_SHOPS_SQL}
SELECT business_id, name, city, categories FROM shops"""


def business_review_join(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join of distinct businesses and distinct reviews on business id."""
    return biz.business_review_join(read_table(spark, folder, "business"),
                                    read_table(spark, folder, "review"))


BUSINESS_REVIEW_JOIN_SQL = """
WITH b AS (SELECT DISTINCT business_id, name, city, categories FROM business),
     r AS (SELECT DISTINCT review_id, business_id, stars, text FROM review)
SELECT coalesce(b.business_id, r.business_id) AS business_id, b.name, b.city, b.categories,
       r.review_id, r.stars, r.text
FROM b FULL OUTER JOIN r ON b.business_id = r.business_id"""


_REPORT_SCHEMA_REVIEWS = T.StructType([T.StructField("city", T.StringType()),
                                       T.StructField("reviews", T.LongType()),
                                       T.StructField("rank", T.IntegerType())])
_REPORT_SCHEMA_DECLARED = T.StructType([T.StructField("city", T.StringType()),
                                        T.StructField("declared_reviews", T.LongType()),
                                        T.StructField("rank", T.IntegerType())])


def _publish_report(spark: SparkSession, report: DataFrame, name: str, schema: T.StructType,
                    out_dir: str | None) -> DataFrame:
    path = out_dir or output_folder(spark, name)
    write_csv(report.orderBy("rank"), path)
    return read_csv(spark, path, schema)


def restaurant_city_review_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Distinct restaurant reviews per city, ranked, written as a headed CSV in rank order."""
    counts = biz.city_review_counts(read_table(spark, folder, "review"), read_table(spark, folder, "business"))
    report = biz.rank_rows(counts, "reviews").select("city", "reviews", "rank")
    return _publish_report(spark, report, "restaurant_city_review_report", _REPORT_SCHEMA_REVIEWS, out_dir)


RESTAURANT_CITY_REVIEW_REPORT_SQL = f"""WITH {_SHOPS_SQL},
counted AS (
  SELECT s.city, count(DISTINCT r.review_id) AS reviews
  FROM shops s LEFT JOIN review r ON r.business_id = s.business_id
  WHERE s.city IS NOT NULL GROUP BY s.city)
SELECT city, reviews, CAST(row_number() OVER (ORDER BY reviews DESC, city) AS INTEGER) AS rank
FROM counted"""


def top_restaurant_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The five cities with the most restaurant reviews, ranked."""
    counts = biz.city_review_counts(read_table(spark, folder, "review"), read_table(spark, folder, "business"))
    top = counts.orderBy(F.col("reviews").desc(), F.col("city").asc()).limit(5)
    return biz.rank_rows(top, "reviews").select("city", "reviews", "rank")


TOP_RESTAURANT_CITIES_SQL = f"""SELECT * FROM ({RESTAURANT_CITY_REVIEW_REPORT_SQL}) WHERE rank <= 5"""


def restaurant_city_declared_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Sum of restaurants' declared review counts per city, ranked, written as a headed CSV."""
    sums = biz.city_declared_counts(read_table(spark, folder, "business"))
    report = biz.rank_rows(sums, "declared_reviews").select("city", "declared_reviews", "rank")
    return _publish_report(spark, report, "restaurant_city_declared_report", _REPORT_SCHEMA_DECLARED, out_dir)


RESTAURANT_CITY_DECLARED_REPORT_SQL = """
WITH shops AS (SELECT DISTINCT business_id, city, review_count FROM business
               WHERE coalesce(list_contains(categories, 'Restaurants'), false) AND city IS NOT NULL),
sums AS (SELECT city, CAST(coalesce(sum(review_count), 0) AS BIGINT) AS declared_reviews
         FROM shops GROUP BY city)
SELECT city, declared_reviews,
       CAST(row_number() OVER (ORDER BY declared_reviews DESC, city) AS INTEGER) AS rank
FROM sums"""


def city_star_histogram(spark: SparkSession, folder: str, city: str = "Charlotte") -> DataFrame:
    """Distinct restaurant reviews of one city counted by star rating."""
    rows = biz.restaurant_reviews(read_table(spark, folder, "review"), read_table(spark, folder, "business"),
                                  ("stars",), cities=[city])
    return rows.groupBy("stars").agg(F.count("*").cast("bigint").alias("reviews"))


CITY_STAR_HISTOGRAM_SQL = f"""WITH {_SHOPS_SQL}
SELECT r.stars, count(DISTINCT r.review_id) AS reviews
FROM review r JOIN shops s ON r.business_id = s.business_id
WHERE s.city = 'Charlotte' GROUP BY r.stars"""


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of businesses and of reviews that belong to restaurants."""
    return biz.category_share(read_table(spark, folder, "business"), read_table(spark, folder, "review"))


CATEGORY_SHARE_SQL = """
WITH b AS (SELECT DISTINCT business_id,
                  coalesce(list_contains(categories, 'Restaurants'), false) AS hit FROM business),
r AS (SELECT DISTINCT review_id, business_id FROM review)
SELECT 'business' AS base, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS matching,
       CAST(count(*) AS BIGINT) AS total,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE hit) / count(*) END AS share
FROM b
UNION ALL
SELECT 'review', CAST(count(*) FILTER (WHERE b.hit) AS BIGINT), CAST(count(*) AS BIGINT),
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE b.hit) / count(*) END
FROM r LEFT JOIN b ON r.business_id = b.business_id"""


def declared_vs_counted_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Each restaurant's declared review count against the reviews present for it."""
    return biz.declared_vs_counted(read_table(spark, folder, "business"), read_table(spark, folder, "review"))


DECLARED_VS_COUNTED_REVIEWS_SQL = """
WITH shops AS (SELECT DISTINCT business_id, city, review_count FROM business
               WHERE coalesce(list_contains(categories, 'Restaurants'), false))
SELECT s.business_id, s.city, s.review_count AS declared,
       CAST(count(DISTINCT r.review_id) AS BIGINT) AS counted,
       CAST(s.review_count AS BIGINT) - count(DISTINCT r.review_id) AS gap
FROM shops s LEFT JOIN review r ON r.business_id = s.business_id
GROUP BY s.business_id, s.city, s.review_count"""


_GROWING_TABLES = ["business", "review", "review_feed", "lang_sample"]


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and columns of each growing input table.

    Distinct rows are counted by a SHA-256 of the whole row; map columns, which
    cannot be compared directly, are hashed through their JSON text with sorted
    keys. Each table is read once and counted in one aggregate.
    """
    parts = []
    for name in _GROWING_TABLES:
        df = read_table(spark, folder, name)
        cols = []
        for field in df.schema.fields:
            if isinstance(field.dataType, T.MapType):
                cols.append(F.to_json(F.map_from_entries(F.array_sort(F.map_entries(F.col(field.name))))))
            else:
                cols.append(F.col(field.name))
        as_text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
        parts.append(df.agg(F.lit(name).alias("table_name"),
                            F.count("*").cast("bigint").alias("row_count"),
                            F.count_distinct(F.sha2(as_text, 256)).cast("bigint").alias("distinct_rows"),
                            F.lit(len(df.columns)).cast("int").alias("column_count")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_city_extracts(spark: SparkSession, folder: str, out_dir: str | None = None,
                        cities: list[str] | None = None) -> DataFrame:
    """Write one headed CSV folder per city of restaurant review id, text and stars.

    Cities match exactly. The extract is written in one pass partitioned by
    city; the returned rows are the files read back, so text round-trips are
    part of the job.
    """
    chosen = cities or EXTRACT_CITIES
    rows = biz.restaurant_reviews(read_table(spark, folder, "review"), read_table(spark, folder, "business"),
                                  ("text", "stars"), cities=chosen)
    path = out_dir or output_folder(spark, "write_city_extracts")
    write_csv(rows.select("city", "review_id", "text", "stars"), path, partition_by=["city"])
    schema = T.StructType([T.StructField("review_id", T.StringType()),
                           T.StructField("text", T.StringType()),
                           T.StructField("stars", T.IntegerType()),
                           T.StructField("city", T.StringType())])
    back = read_csv(spark, path, schema, {"basePath": path})
    return back.select("city", "review_id", "text", "stars")


WRITE_CITY_EXTRACTS_SQL = f"""WITH {_SHOPS_SQL}
SELECT DISTINCT s.city, r.review_id, r.text, r.stars
FROM review r JOIN shops s ON r.business_id = s.business_id
WHERE s.city IN ('Las Vegas', 'Charlotte', 'Phoenix', 'Pittsburgh')"""
