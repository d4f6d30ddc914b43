"""Model operators against brute-force Python on small corpora built here."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.operators import features as FT
from ratecraft.operators import knn as K
from ratecraft.operators import logistic as LR
from ratecraft.operators import naive_bayes as NB
from ratecraft.operators.corpus import with_labels


def _corpus(spark, n=60, seed=3):
    rnd = random.Random(seed)
    vocab = ["good", "bad", "tasti", "slow", "rude", "love", "cold", "fresh", "wait", "price"]
    rows = []
    for i in range(n):
        stars = rnd.randint(1, 5)
        words = [rnd.choice(vocab[:5] if stars <= 2 else vocab[4:]) for _ in range(rnd.randint(0, 7))]
        rows.append((f"r{i:03d}", stars, " ".join(words)))
    # Odd rows: empty text, one repeated word, and an unknown rating.
    rows += [("r900", 4, ""), ("r901", 5, "good good good"), ("r902", 0, "bad")]
    df = spark.createDataFrame(rows, "review_id string, stars int, clean_text string")
    return rows, with_labels(df)


def _label(stars, classes):
    if not 1 <= stars <= 5:
        return None
    if classes == 5:
        return stars
    return 1 if stars <= 2 else (2 if stars == 3 else 3)


def _brute_nb(train, test, classes, mode, alpha):
    """Scores per (doc, label) computed directly from the formulas."""
    by_class = {}
    for _, stars, text in train:
        lab = _label(stars, classes)
        if lab is not None:
            by_class.setdefault(lab, []).append(text.split(" "))
    n_rows = sum(len(v) for v in by_class.values())
    counts = {c: Counter(w for doc in docs for w in doc) for c, docs in by_class.items()}
    vocab = set().union(*counts.values())
    out = {}
    for rid, stars, text in test:
        if _label(stars, classes) is None:
            continue
        for c, docs in by_class.items():
            s = math.log10(len(docs) / n_rows)
            cnt = counts[c]
            for w in text.split(" "):
                n = cnt.get(w, 0)
                if mode == "reference":
                    if n > 0:
                        s += math.log10((n + alpha) / (len(cnt) + alpha * len(vocab)))
                elif mode == "standard":
                    if w in vocab:
                        s += math.log10((n + alpha) / (sum(cnt.values()) + alpha * len(vocab)))
                else:
                    s += math.log10((n + alpha) / (sum(cnt.values()) + alpha * len(vocab)))
            out[(rid, c)] = s
    return out


@pytest.mark.parametrize("classes", [3, 5])
def test_naive_bayes_scores_match_formulas(spark, classes):
    rows, corpus = _corpus(spark)
    train_ids = {r[0] for r in rows[::2]}
    long = NB.long_labels(corpus, classes=(classes,))
    model = NB.fit(long.where(F.col("review_id").isin(list(train_ids))))
    test_docs = corpus.where(~F.col("review_id").isin(list(train_ids))).select("review_id", "clean_text")
    got = NB.scores(model, test_docs, modes=("reference", "standard", "smooth"), alphas=(1.0, 2.5)).collect()
    train = [r for r in rows if r[0] in train_ids]
    test = [r for r in rows if r[0] not in train_ids]
    for mode in ("reference", "standard", "smooth"):
        for alpha in (1.0, 2.5):
            want = _brute_nb(train, test, classes, mode, alpha)
            have = {(r.review_id, r.label): r.score for r in got if r.mode == mode and r.alpha == alpha}
            scored = {k: v for k, v in have.items() if k[0] in {t[0] for t in test if _label(t[1], classes)}}
            assert set(scored) == set(want)
            for key, value in want.items():
                assert scored[key] == pytest.approx(value, abs=1e-9)


def test_naive_bayes_prediction_breaks_ties_to_lowest_label(spark):
    scores = spark.createDataFrame(
        [("d", 5, 1, "standard", 1.0, -2.0), ("d", 5, 2, "standard", 1.0, -2.0), ("d", 5, 3, "standard", 1.0, -5.0)],
        "review_id string, classes int, label int, mode string, alpha double, score double")
    assert NB.predict(scores).first()["predicted"] == 1


def _dist(a, b):
    if len(a) != len(b):
        return max(len(a), len(b))
    return sum(1 for x, y in zip(a, b) if x != y)


def test_knn_neighbours_equal_brute_force(spark):
    rnd = random.Random(1)
    alphabet = "ab "
    train = [(f"t{i:03d}", "".join(rnd.choice(alphabet) for _ in range(rnd.choice([0, 1, 2, 3, 3, 4, 5, 8]))),
              rnd.randint(1, 5)) for i in range(60)]
    queries = [(f"q{i}", "".join(rnd.choice(alphabet) for _ in range(rnd.choice([0, 1, 2, 3, 4, 6, 9]))))
               for i in range(25)]
    tdf = spark.createDataFrame(train, "train_id string, ttext string, label5 int")
    qdf = spark.createDataFrame(queries, "query_id string, qtext string")
    for k in (1, 7, 59, 80):
        got = {}
        for r in K.neighbours(qdf, tdf, k).collect():
            got.setdefault(r.query_id, []).append((r.rank, r.train_id, r.distance))
        for qid, qt in queries:
            ranked = sorted((_dist(qt, tt), len(tt), tid) for tid, tt, _ in train)[:k]
            assert sorted(got.get(qid, [])) == [(i + 1, tid, d) for i, (d, _, tid) in enumerate(ranked)]


def test_knn_distance_laws(spark):
    pairs = [("abc", "abd"), ("", ""), ("ab", "abc"), ("same", "same"), ("xyz", "abc")]
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select(K.distance(F.col("a"), F.col("b")).alias("ab"), K.distance(F.col("b"), F.col("a")).alias("ba")).collect()
    for (a, b), r in zip(pairs, rows):
        assert r.ab == r.ba == _dist(a, b)
        assert (r.ab == 0) == (a == b)


def test_knn_sweep_drops_counts_below_one():
    assert K.sweep(100) == [5, 10, 15, 20, 25]
    assert K.sweep(10_000) == [85, 90, 95, 100, 105, 110, 115]
    assert K.single_k(4) == 1


def _brute_tfidf(docs, stop, max_features):
    """Word-pair TF-IDF with smoothed IDF and unit rows, as the formulas state."""
    pairs = {}
    for rid, text in docs:
        toks = [t for t in text.split(" ") if t and t not in stop]
        pairs[rid] = Counter(f"{a} {b}" for a, b in zip(toks, toks[1:]))
    n = len(docs)
    df = Counter(t for c in pairs.values() for t in c)
    total = Counter()
    for c in pairs.values():
        total.update(c)
    kept = [t for t in df if df[t] <= 0.9 * n]
    vocab = sorted(kept, key=lambda t: (-total[t], t))[:max_features]
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}
    out = {}
    for rid, c in pairs.items():
        raw = {t: c[t] * idf[t] for t in vocab if c[t]}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        out.update({(rid, t): v / norm for t, v in raw.items()})
    return out


def test_tfidf_matches_formulas(spark):
    rows, corpus = _corpus(spark, n=80)
    docs = [(r[0], r[2]) for r in rows]
    model = FT.fit(corpus.select("review_id", "clean_text"), ["wait"], max_features=12)
    got = {(r.review_id, r.term): r.weight for r in FT.transform(model, corpus).collect()}
    want = _brute_tfidf(docs, {"wait"}, 12)
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key] == pytest.approx(value, abs=1e-9)


def test_logistic_gradient_and_fit_match_numpy(spark):
    rows, corpus = _corpus(spark, n=50)
    model = FT.fit(corpus.select("review_id", "clean_text"), [], max_features=8)
    feats = FT.transform(model, corpus)
    feature_rows = LR.feature_rows(feats, corpus)
    long = NB.long_labels(corpus, classes=(5,)).select("review_id", "classes", "label")
    design = LR.design(feature_rows, long)
    labels = sorted({(5, r.label) for r in long.collect()})
    n_features = model.vocabulary.count()
    places = {r.term: r.place for r in model.vocabulary.collect()}
    weights = {}
    for r in feats.collect():
        weights.setdefault(r.review_id, {})[places[r.term]] = r.weight
    ids = [r.review_id for r in long.collect()]
    y = {r.review_id: r.label for r in long.collect()}
    x = np.zeros((len(ids), n_features + 1))
    for i, rid in enumerate(ids):
        x[i, 0] = 1.0
        for p, w in weights.get(rid, {}).items():
            x[i, p] = w
    beta = np.zeros((len(labels), n_features + 1))
    for _ in range(3):
        grad = np.zeros_like(beta)
        for j, (_, lab) in enumerate(labels):
            target = np.array([1.0 if y[rid] == lab else 0.0 for rid in ids])
            grad[j] = x.T @ (target - 1 / (1 + np.exp(-(x @ beta[j]))))
        if _ == 0:
            got = LR.gradient(design, labels, beta, n_features)
            assert np.allclose(got, grad, atol=1e-9)
        beta = beta + 0.001 * grad
    fitted = LR.fit(design, labels, n_features, steps=3)
    assert np.allclose(fitted.beta, beta, atol=1e-9)


def test_class_priors_match_the_trained_model(spark, sf):
    from ratecraft.plans import naive_bayes as NP

    got = {(r.classes, r.label): (r.rows, r.prior) for r in NP.class_priors(spark, sf).collect()}
    model = {(r.classes, r.label): r.rows for r in NP.class_vocabulary_sizes(spark, sf).collect()}
    assert {k: v[0] for k, v in got.items()} == model
    for classes in (3, 5):
        assert abs(sum(p for (c, _), (_, p) in got.items() if c == classes) - 1) < 1e-9


def test_cleaned_city_extracts_equal_the_cleaned_corpus(spark, sf, scratch):
    from ratecraft.plans import corpus as CP
    from ratecraft.plans import reports as RP
    from ratecraft.sources.csv_files import read_labelled_corpus

    out = f"{scratch}/extracts"
    got = {r.review_id: (r.city, r.stars, r.clean_text) for r in CP.clean_city_extracts(spark, sf, out).collect()}
    cities = {r.review_id: r.city for r in RP.write_city_extracts(spark, sf).collect()}
    corpus = {r.review_id: (r.stars, r.clean_text) for r in CP.clean_review_corpus(spark, sf).collect()}
    assert got and got == {i: (city, *corpus[i]) for i, city in cities.items()}
    for city in set(cities.values()):
        written = read_labelled_corpus(spark, f"{out}/clean/city={city}").collect()
        assert sorted((r.text, r.stars) for r in written) == sorted((t, s) for c, s, t in got.values() if c == city)


def test_votes_counted_where_neighbours_are_found_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(K, "BLOCK_CHARS", 3000)  # several blocks of queries for a length
    rnd = random.Random(2)
    train = [(f"t{i:03d}", "".join(rnd.choice("aé😀 ") for _ in range(rnd.choice([0, 2, 3, 3, 70]))), rnd.choice([None, 1, 2, 5]))
             for i in range(80)]
    queries = [(i, "".join(rnd.choice("aé😀 ") for _ in range(rnd.choice([0, 1, 3, 3, 70, 90])))) for i in range(40)]
    tdf = spark.createDataFrame(train, "train_id string, ttext string, label5 int")
    ks = [1, 6, 79]
    rows = K.predictions(spark.createDataFrame(queries, "query_id long, qtext string"), tdf, ks).collect()
    got = {(r.query_id, r.k): r.label5 for r in rows}
    assert len(rows) == len(got) == len(queries) * len(ks)
    for query_id, text in queries:
        ranked = [label for *_, label in sorted((_dist(text, t), len(t), tid, label or 0) for tid, t, label in train)]
        for k in ks:
            votes = [label for label in ranked[:k] if label]
            assert got[query_id, k] == (max(votes, key=lambda v: (votes.count(v), -votes.index(v))) if votes else None)


def test_word_pairs_are_counted_before_they_are_shuffled(spark):
    docs = spark.createDataFrame([("a", "good food good food"), ("b", "good food"), ("c", ""), ("b", "the slow food")],
                                 "review_id string, clean_text string").coalesce(1)
    counts = FT.term_frequencies(docs, ["the"], (1, 2))
    assert "Generate" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counts.collect())) == [("food", 3, 4), ("food good", 1, 1), ("good", 2, 3), ("good food", 2, 3),
                                                    ("slow", 1, 1), ("slow food", 1, 1)]
    model = FT.TfidfModel(spark.createDataFrame([("good food", 1, 1.0), ("slow", 2, 2.0), ("rude", 3, 9.0)], "term string, place int, idf double"),
                          3, ["the"], (1, 2))
    # Rows of one id count as one review.
    got = {r.review_id: (r.places, r.weights) for r in FT.vectors(model, docs).collect()}
    assert got == {"a": ([1], [1.0]), "b": ([1, 2], pytest.approx([1 / math.sqrt(5), 2 / math.sqrt(5)])), "c": ([], [])}


def test_logistic_predictions_equal_the_largest_margins(spark):
    rows = spark.createDataFrame([(1, [1, 2], [0.6, 0.8]), (2, [], []), (3, [2], [1.0])], "review_id long, places array<int>, weights array<double>")
    model = LR.LogisticModel([(3, 1), (3, 3), (5, 2), (5, 4)], np.array([[0.5, 1, -3], [0.5, -1, 2], [0, 2, 0], [0, 0, 1]]))
    got = sorted(map(tuple, LR.predictions(model, rows, ["review_id"]).collect()))
    assert got == sorted((r.review_id, r.classes, r.predicted) for r in LR.predict(LR.margins(model, rows, spark)).collect())
    assert "Exchange" not in LR.predictions(model, rows, ["review_id"])._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("common", [3, 1 << 17])
def test_naive_bayes_predictions_are_chosen_in_a_documents_own_row(spark, monkeypatch, common):
    monkeypatch.setattr(NB, "COMMON_WORDS", common)  # 3: most words are rare
    rows, corpus = _corpus(spark)
    long = NB.long_labels(corpus)
    model = NB.fit(long.where("review_id < 'r030'"))
    test = long.where("review_id >= 'r030'")
    docs = test.select("review_id", "clean_text").distinct()
    found = NB.predictions(model, docs, test)
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r.review_id, r.classes, r.mode, r.alpha): r.predicted for r in found.collect()}
    texts = [r for r in rows if r[0] >= "r030"]
    want = {}
    for classes in (3, 5):
        for mode in NB.MODES:
            for alpha in NB.ALPHAS:
                scores = _brute_nb([r for r in rows if r[0] < "r030"], texts, classes, mode, alpha)
                for rid in {rid for rid, _ in scores}:
                    want[rid, classes, mode, alpha] = max((round(s, 9), -label) for (i, label), s in scores.items() if i == rid)[1] * -1
    assert got == want


def test_training_rows_are_read_once_for_all_steps(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(c, 1 + i % 2, [1 + i % 3], [1.0]) for i in range(20) for c in (3, 5)]
    schema = "classes int, label int, places array<int>, weights array<double>"
    design = spark.createDataFrame(rows, schema)
    labels = [(3, 1), (3, 2), (5, 1), (5, 2)]
    model = LR.fit(design.mapInArrow(counted, schema), labels, 3, steps=4)
    assert read.value == len(rows)
    beta = np.zeros((4, 4))
    for _ in range(4):
        beta = beta + LR.RATE * LR.gradient(design, labels, beta, 3)
    assert model.beta == pytest.approx(beta)
