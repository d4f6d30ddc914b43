"""Restaurants, the business-review join and the city reports.

A restaurant is a business whose ``categories`` list has an element exactly
equal to ``Restaurants``: case and spaces matter, so ``Pop-Up Restaurants``,
``restaurants`` and `` Restaurants`` do not count, and a null or empty list
never matches.

Join strategy. Reviews are the big side and a few popular businesses draw a
large share of them. Joins therefore keep reviews on the streamed side:
Spark broadcasts the business side when its estimated or measured size is
below the broadcast threshold, and otherwise adaptive execution splits the
skewed partitions of the review side. Full outer joins, which adaptive
execution cannot split, are built as a left join plus an anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.places import place_keys, tidy_spaces

RESTAURANT_CATEGORY = "Restaurants"


def is_restaurant(categories: str = "categories"):
    """True when the list has an element exactly ``Restaurants``; null lists are false."""
    return F.coalesce(F.array_contains(F.col(categories), RESTAURANT_CATEGORY), F.lit(False))


def restaurants(business: DataFrame, columns: tuple[str, ...] = ("business_id", "name", "city", "categories"),
                cities: list[str] | None = None) -> DataFrame:
    """Distinct restaurant businesses, optionally of the given cities (exact match).

    Both filters run before the dedup shuffle (rows with equal ids are
    copies, so this is exact), which lets the city test reach the Parquet
    scan as a pushed filter.
    """
    rows = business.where(is_restaurant())
    if cities is not None:
        rows = rows.where(F.col("city").isin(cities))
    return rows.select(*columns).dropDuplicates(["business_id"])


def restaurant_reviews(review: DataFrame, business: DataFrame, review_columns: tuple[str, ...],
                       cities: list[str] | None = None) -> DataFrame:
    """Reviews of restaurants with the restaurant's city, repeated reviews taken once.

    Filtering by restaurant (and city) happens in the join, before the review
    rows are deduplicated, so only matching rows reach the dedup shuffle.
    """
    shops = restaurants(business, ("business_id", "city"), cities)
    cols = list(dict.fromkeys(["review_id", "business_id", *review_columns]))
    joined = review.select(*cols).join(shops, "business_id", "inner")
    return joined.distinct()


def business_review_join(business: DataFrame, review: DataFrame) -> DataFrame:
    """Full outer join of distinct businesses and distinct reviews on ``business_id``.

    Built as (reviews LEFT JOIN businesses) UNION ALL (businesses with no
    review), which gives the same rows as a full outer join but lets adaptive
    execution split the partitions of popular businesses.
    """
    biz = business.select("business_id", "name", "city", "categories").dropDuplicates(["business_id"])
    rev = review.select("review_id", "business_id", "stars", "text").distinct()
    with_business = rev.join(biz, "business_id", "left")
    reviewed_ids = rev.select("business_id").distinct()
    lonely = (biz.join(reviewed_ids, "business_id", "left_anti")
              .select("business_id", "name", "city", "categories",
                      F.lit(None).cast("string").alias("review_id"),
                      F.lit(None).cast("int").alias("stars"),
                      F.lit(None).cast("string").alias("text")))
    cols = ["business_id", "name", "city", "categories", "review_id", "stars", "text"]
    return with_business.select(*cols).unionByName(lonely.select(*cols))


def rank_rows(df: DataFrame, value: str, key: str = "city") -> DataFrame:
    """Rank rows by ``value`` descending, then ``key`` ascending, from 1.

    Used on per-city tables, whose size is the number of cities, not reviews.
    """
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w))


def city_review_counts(review: DataFrame, business: DataFrame) -> DataFrame:
    """Distinct restaurant reviews per non-null city; cities with none get 0.

    Counting ``review_id`` distinctly absorbs repeated review rows without a
    separate dedup of the review table, and the two-level aggregate that Spark
    plans for it shuffles by (city, review_id), so a big city does not land in
    one task.
    """
    shops = restaurants(business, ("business_id", "city")).where(F.col("city").isNotNull())
    counted = (review.select("review_id", "business_id")
               .join(shops, "business_id", "inner")
               .groupBy("city").agg(F.countDistinct("review_id").alias("reviews")))
    cities = shops.select("city").distinct()
    return (cities.join(counted, "city", "left")
            .select("city", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews")))


def city_declared_counts(business: DataFrame) -> DataFrame:
    """Sum of restaurants' own declared ``review_count`` per non-null city."""
    shops = restaurants(business, ("business_id", "city", "review_count")).where(F.col("city").isNotNull())
    return (shops.groupBy("city")
            .agg(F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("declared_reviews")))


def declared_vs_counted(business: DataFrame, review: DataFrame) -> DataFrame:
    """Each restaurant's declared review count beside the reviews present for it."""
    shops = restaurants(business, ("business_id", "city", "review_count"))
    counted = (review.select("review_id", "business_id")
               .join(shops.select("business_id"), "business_id", "inner")
               .groupBy("business_id").agg(F.countDistinct("review_id").alias("counted")))
    return (shops.join(counted, "business_id", "left")
            .select("business_id", "city",
                    F.col("review_count").alias("declared"),
                    F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted"))
            .withColumn("gap", (F.col("declared").cast("bigint") - F.col("counted"))))


def category_share(business: DataFrame, review: DataFrame) -> DataFrame:
    """Share of businesses, and of reviews, that are restaurants."""
    biz = business.select("business_id", is_restaurant().alias("hit")).dropDuplicates(["business_id"])
    biz_row = biz.agg(F.lit("business").alias("base"),
                      F.count_if("hit").cast("bigint").alias("matching"),
                      F.count("*").cast("bigint").alias("total"))
    rev = (review.select("review_id", "business_id")
           .join(biz, "business_id", "left")
           .agg(F.lit("review").alias("base"),
                F.countDistinct(F.when(F.col("hit"), F.col("review_id"))).cast("bigint").alias("matching"),
                F.countDistinct("review_id").cast("bigint").alias("total")))
    both = biz_row.unionByName(rev)
    return both.withColumn("share", F.try_divide(F.col("matching").cast("double"), F.col("total")))


def unified_cities(business: DataFrame, review: DataFrame) -> DataFrame:
    """``(city, unified_city, businesses, restaurant_reviews)`` for every spelling of a city, blank ones left out.

    Spellings that differ only in case, accents and white space are one city. It
    takes the spelling that most businesses use (ties: the lowest by code point).
    Businesses are counted per spelling first, so names are compared once each.
    """
    named = business.where(tidy_spaces("city") != "")
    spellings = named.groupBy("city").agg(F.countDistinct("business_id").cast("bigint").alias("businesses"))
    spellings = spellings.withColumn("_key", place_keys("city"))
    chosen = spellings.groupBy("_key").agg(F.min(F.struct(-F.col("businesses"), "city"))["city"].alias("_chosen"))
    return (spellings.join(chosen, "_key").join(city_review_counts(review, named), "city", "left")
            .select("city", tidy_spaces("_chosen").alias("unified_city"), "businesses",
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("restaurant_reviews")))


def business_ratings(reviews: DataFrame) -> DataFrame:
    """``(business_id, stars, review_count)`` of each reviewed business, from one row per review.

    ``stars`` is the mean rounded to the nearest half, exact halfway cases
    upwards. It is worked out in whole numbers, so no mean just below or at the
    middle is misjudged. Reviews without 1 to 5 stars do not count.
    """
    counted = (reviews.where(F.col("stars").between(1, 5) & F.col("business_id").isNotNull()).groupBy("business_id")
               .agg(F.sum("stars").alias("_sum"), F.count("*").cast("bigint").alias("review_count")))
    return counted.select("business_id", (F.expr("(4 * _sum + review_count) div (2 * review_count)") / 2).alias("stars"), "review_count")
