"""Document steps keep columns that are named like their own helper columns, and their values."""

from __future__ import annotations

import pytest

from innflow.llm.exact_copies import drop_exact_copies
from innflow.llm.mixing import take_mix
from innflow.llm.near_copies import drop_near_copies
from innflow.llm.quality import drop_low_quality

HELPERS = ("_n_words", "_shard", "_repeats", "_text_digest", "_id", "_kept", "_place", "_copies", "place", "digest", "other0")
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{h}` string" for h in HELPERS)


def rows():
    # Made-up prose: sixty different words, so that the quality rules pass it.
    return [
        (i, " ".join(f"w{(i * 37 + k * k) % 997}a" for k in range(60)), "en", "s", *[f"{h} of {i}" for h in HELPERS])
        for i in range(40)
    ]


@pytest.mark.parametrize("step", [drop_low_quality, drop_exact_copies, drop_near_copies, take_mix])
def test_clashing_columns_keep_their_values(spark, step):
    given = rows()
    docs = spark.createDataFrame([*given, given[3]], SCHEMA)
    left = step(docs)
    assert left.columns == docs.columns
    found = {tuple(r) for r in left.collect()}
    assert len(found) > 20 and found <= set(given)


@pytest.mark.parametrize("step", [drop_low_quality, drop_exact_copies, drop_near_copies, take_mix])
def test_empty_table(spark, step):
    docs = spark.createDataFrame([], SCHEMA)
    assert step(docs).collect() == []
