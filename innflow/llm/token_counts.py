"""Token counts of texts under a unigram vocabulary, without building the tokens.

Aho-Corasick finds every vocabulary piece in a word in one pass. A Viterbi pass over the matches
carries only the best score and the number of pieces at each position, which is all a count
needs. Ties are broken as unigram tokenizers do: of equal scores the path whose last piece is
the longest wins. A character without a piece costs one token for each of its bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from innflow.llm.words import pieces as text_pieces
from innflow.sources.tables import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
MOST_REMEMBERED = 400_000


def read_vocabulary(model_file: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in ids}


class WordCounts(dict):
    """Token counts by word; a word that is asked for the first time is counted then."""

    def __init__(self, vocabulary: dict[str, float]):
        super().__init__()
        self.unknown = min(vocabulary.values(), default=0.0) - UNKNOWN_PENALTY
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.matches.add_word(piece, (len(piece), score))
        if vocabulary:
            self.matches.make_automaton()

    def __missing__(self, word: str) -> int:
        if len(self) >= MOST_REMEMBERED:
            self.clear()
        self[word] = count = self.count(SPACE + word)
        return count

    def count(self, word: str) -> int:
        """The number of tokens of the best path through one word."""
        score, count = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        done = 0

        def close(upto: int) -> None:
            nonlocal done
            while done < upto:  # positions that no piece of one character reaches
                done += 1
                if done not in single:
                    other = score[done - 1] + self.unknown
                    if done not in reached or other > score[done]:
                        score[done], count[done] = other, count[done - 1] + len(word[done - 1].encode("utf-8", "surrogatepass"))

        single, reached = set(), set()
        for last, (length, value) in self.matches.iter(word) if len(self.matches) else ():
            end = last + 1
            close(last)
            candidate = score[end - length] + value
            if end not in reached or candidate > score[end]:
                score[end], count[end] = candidate, count[end - length] + 1
                reached.add(end)
            if length == 1:
                single.add(end)
        close(len(word))
        return count[-1]


def count_tokens(docs: DataFrame, vocabulary: dict[str, float]) -> DataFrame:
    """The number of tokens of each text: doc_id, n_chars, n_tokens.

    Texts are split at spaces, and each word starts with a space mark, the first one too. A null or
    empty text has no tokens. Repeated rows are each returned; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCounts(vocabulary)
        for batch in text_pieces(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            counts = [sum(map(words.__getitem__, t.removeprefix(" ").split(" "))) if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array([len(t) for t in texts], np.int64)), pa.array(np.array(counts, np.int64))],
                names=["doc_id", "n_chars", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_chars long, n_tokens long")


def document_tokens(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts of all documents of a table folder.

    The vocabulary is by default the piece model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, tables_dir, "documents"), read_vocabulary(model_file))
