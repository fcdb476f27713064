"""Token counts compared with a unigram tokenizer on the same vocabulary."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from innflow.llm.token_counts import count_tokens, read_vocabulary


def test_counts_equal_the_tokenizer(spark):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    special = [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256))]
    lowest = min(vocabulary.values())
    tokenizer = Tokenizer(models.Unigram([(p, lowest) for p, _ in special] + list(vocabulary.items()), 0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    choose = random.Random(2)
    parts = ["the", " ", " ", "  ", "unbelievable", "é", "東京", "\n", "🙂", "ab", "x" * 30, "of", "12345", "Straße"]
    rows = [(i, "".join(choose.choices(parts, k=i % 40)), "n") for i in range(400)]
    rows += [(None, None, None), (1000, "", None), (1001, "aab ab " * 20000, None), rows[5]]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), vocabulary).collect()
    want = [(i, len(t or ""), len(tokenizer.encode(t or "").ids)) for i, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
