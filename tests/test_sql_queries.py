"""Queries with reference SQL: the Spark result equals DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ratecraft.plans import corpus, reports, sampling
from reference_sql import duck, normalise

CASES = [
    (reports.top_restaurant_cities, reports.TOP_RESTAURANT_CITIES_SQL),
    (reports.restaurant_city_review_report, reports.RESTAURANT_CITY_REVIEW_REPORT_SQL),
    (reports.restaurant_city_declared_report, reports.RESTAURANT_CITY_DECLARED_REPORT_SQL),
    (reports.restaurant_businesses, reports.RESTAURANT_BUSINESSES_SQL),
    (reports.business_review_join, reports.BUSINESS_REVIEW_JOIN_SQL),
    (reports.city_star_histogram, reports.CITY_STAR_HISTOGRAM_SQL),
    (reports.category_share, reports.CATEGORY_SHARE_SQL),
    (reports.declared_vs_counted_reviews, reports.DECLARED_VS_COUNTED_REVIEWS_SQL),
    (reports.write_city_extracts, reports.WRITE_CITY_EXTRACTS_SQL),
    (sampling.label_reviews, sampling.LABEL_REVIEWS_SQL),
    (sampling.distinct_labels, sampling.DISTINCT_LABELS_SQL),
    (sampling.split_reviews_weighted, sampling.SPLIT_REVIEWS_WEIGHTED_SQL),
    (sampling.split_reviews_exact, sampling.SPLIT_REVIEWS_EXACT_SQL),
    (sampling.balanced_city_sample, sampling.BALANCED_CITY_SAMPLE_SQL),
    (sampling.longest_per_star, sampling.LONGEST_PER_STAR_SQL),
    (sampling.slice_reviews, sampling.SLICE_REVIEWS_SQL),
    (corpus.tokenize_letters, corpus.TOKENIZE_LETTERS_SQL),
    (corpus.remove_stopwords, corpus.REMOVE_STOPWORDS_SQL),
    (corpus.lemmatize_corpus, corpus.LEMMATIZE_CORPUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = normalise(job(spark, folder).collect())
    expected = normalise(duck(folder).sql(sql).fetchall())
    assert got == expected
