"""A small corpus with odd rows, and an empty one. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, node string, size string, spans string, score string"


def corpus() -> dict[int, str | None]:
    rng = random.Random(7)
    words = ["the", "of", "and", "Réd", "blue", "ONE", "two.", "日本", "x#y", "12", "quick", "fox", "über", "to"]
    base = [rng.choice(words) for _ in range(300)]
    docs = {k: " ".join(rng.choice(words) for _ in range(rng.randrange(1, 80))) for k in range(20)}
    for k in range(20, 60):  # near copies with a few changed words, and shared passages
        copy = list(base[:120])
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(120)] = f"new{k}"
        docs[k] = " ".join(copy)
    docs |= {60: " ".join(base), 61: "\n".join(base[100:160]), 62: " ".join(base[40:90] + ["end"] * 70), 63: "a " * 60, 64: " ".join(base) + "\r\n\t "}
    docs |= {70: None, 71: "", 72: " \n\t", 73: "one", 74: "One", 75: "o ne", 76: "wide　 space \n x", 77: "<|endoftext|> a<|endoftext|>", 78: "long " * 30000}
    return docs


def frame(spark, docs):
    rows = [(k, t, ("en", "fr", None)[k % 3], "s", len(t or ""), -k, "n", "s", "p", "c") for k, t in docs]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def texts():
    return corpus()


@pytest.fixture(scope="session")
def docs(spark, texts):
    return frame(spark, texts.items()).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return frame(spark, [])
