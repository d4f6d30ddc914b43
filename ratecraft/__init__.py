"""ratecraft: review analytics and star-rating prediction on Spark DataFrames.

The package joins business and review tables, reports on restaurants by city,
draws balanced samples, cleans and stems review text, builds n-gram TF-IDF
features, and trains and compares Naive Bayes, nearest-neighbour and
one-vs-rest logistic classifiers that rate reviews in batch or as a stream.

Layout:
    sources    reading, ingesting, flattening and writing tables
    functions  column expressions and small per-value helpers (Porter stemmer)
    operators  DataFrame -> DataFrame building blocks
    plans      named jobs that read a folder of tables and return a DataFrame
    streaming  Structured Streaming jobs over the review feed
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
