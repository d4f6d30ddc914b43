"""Jobs that keep the business table in order: one name per city, ratings that follow new reviews.

Both write the whole business table anew, row for row, to a folder of their
own, and return what changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import business as biz
from ratecraft.session import materialize, output_folder
from ratecraft.sources import feed as FD
from ratecraft.sources.tables import BUSINESS_SCHEMA, read_table


def unify_city_names(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every stored spelling of a city with its one unified name, its businesses and restaurant reviews.

    The written business table has the unified names; null and blank cities stay as they are.
    """
    business = read_table(spark, folder, "business")
    cities = materialize(biz.unified_cities(business, read_table(spark, folder, "review")))
    renamed = business.join(cities.select("city", "unified_city"), "city", "left").withColumn("city", F.coalesce("unified_city", "city"))
    renamed.select(*BUSINESS_SCHEMA.names).write.parquet(out_dir or output_folder(spark, "unify_city_names"))
    return cities


def refresh_business_ratings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every business's old and new stars and review count, after the feed's reviews have arrived.

    A review counts once, in its latest version and for the business that this
    version names. Businesses without reviews get null stars and a count of 0.
    """
    business = read_table(spark, folder, "business")
    reviews = FD.current_versions(read_table(spark, folder, "review"), FD.parse(read_table(spark, folder, "review_feed")))
    new = materialize(biz.business_ratings(reviews).select("business_id", F.col("stars").alias("new_stars"), F.col("review_count").alias("new_count")))
    rated = business.join(new, "business_id", "left").fillna(0, subset=["new_count"])
    kept = [c for c in BUSINESS_SCHEMA.names if c not in ("stars", "review_count")]
    table = rated.select(*kept, F.col("new_stars").alias("stars"), F.col("new_count").cast("int").alias("review_count"))
    table.select(*BUSINESS_SCHEMA.names).write.parquet(out_dir or output_folder(spark, "refresh_business_ratings"))
    return rated.select("business_id", F.col("stars").alias("old_stars"), F.col("review_count").alias("old_review_count"),
                        F.col("new_stars").alias("stars"), F.col("new_count").alias("review_count")).dropDuplicates(["business_id"])
