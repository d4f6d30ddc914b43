"""Steps that clean a corpus decide per row, keep other columns and take odd tables. All texts are made up for the test."""

from __future__ import annotations

import pytest

from ratecraft.llm import stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, spans string, evidence string"


def table(spark, rows):
    return spark.createDataFrame([(k, t, "en", "s", len(t or ""), "own", "own", "own") for k, t in rows], SCHEMA)


def texts(df):
    rows = df.collect()
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert all(r.score == r.spans == r.evidence == "own" for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_exact_copies_of_reused_ids(spark):
    rows = [(5, "one text"), (5, "another text"), (3, "another text"), (5, "one text"), (7, "onetext"), (None, "alone"), (None, "alone"), (8, None), (9, "")]
    assert texts(stages.drop_exact_copies(spark, table(spark, rows), "")) == [(3, "another text"), (5, "one text"), (8, None), (None, "alone")]


def test_near_copies_of_reused_ids(spark):
    words = [f"w{k}" for k in range(80)]
    near = " ".join(words[:-1] + ["end"])
    rows = [(5, " ".join(words)), (5, "quite another text of six words"), (3, near), (4, "short"), (None, "alone"), (6, None)]
    expected = [(3, near), (4, "short"), (5, "quite another text of six words"), (6, None), (None, "alone")]
    assert texts(stages.drop_near_copies(spark, table(spark, rows), "")) == expected


def test_masking_keeps_other_columns(spark):
    masked = stages.mask_personal_data(spark, table(spark, [(1, "write to a@b.example"), (2, None), (3, "")]), "")
    assert texts(masked) == [(1, "write to <email>"), (2, None), (3, "")]
    assert {r.doc_id: r.n_chars for r in masked.collect()}[1] == len("write to <email>")


def test_toxic_documents_go(spark, scratch):
    rows = [(k, f"{'you stupid idiot' if k % 4 == 0 else 'a kind and helpful'} neighbour {k} wrote about gardens") for k in range(200)] + [(None, "plain"), (900, None), (901, "")]
    folder = f"{scratch}/toxic"
    spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = texts(stages.drop_toxic(spark, table(spark, rows), folder))
    assert kept == sorted(((k, t) for k, t in rows if k is None or k % 4 or k == 900), key=str)


@pytest.mark.parametrize("stage", [stages.drop_exact_copies, stages.drop_near_copies, stages.mask_personal_data])
def test_empty_tables(spark, stage):
    assert not texts(stage(spark, table(spark, []), ""))
