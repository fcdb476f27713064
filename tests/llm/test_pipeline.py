"""The corpus pipeline on made-up prose: what each stage must take away is planted, all else stays."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _kept string"


def prose(seed: int, words: int = 120) -> list[str]:
    vocabulary = [f"{a}{b}{c}" for a in ("ha", "to", "re", "mi", "su") for b in ("l", "n", "st", "ver") for c in ("e", "ing", "o", "ant")]
    return random.Random(seed).choices(vocabulary, k=words)


def test_planted_documents_go_and_the_others_stay(spark, tmp_path):
    texts = {i: " ".join(prose(i)) for i in range(60)}
    texts[100] = texts[7].capitalize()  # exact copy; of equal texts the largest id stays
    near = prose(8)
    near[60] = "changed"
    texts[101] = " ".join(near)  # near copy; of a group the smallest id stays
    texts[102] = "too short"
    texts[103] = "again and again " * 60
    texts[104] = None
    rows = [(i, t, "en", "web", None, "own value") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {*range(60), 100} - {7}
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda s: s[0])
def test_stages_keep_the_columns(spark, stage):
    docs = spark.createDataFrame([(1, " ".join(prose(1)), "en", "web", 5, "x")], SCHEMA)
    assert stage[1](spark, docs, "").columns == docs.columns
