"""Token counts of whole texts under a SentencePiece byte-pair model.

Counting needs no token ids. A text falls apart at its spaces, since no piece of
such a model has a space after its first character other than in a run of
spaces; each task merges the words it has not met before in one batch
(:mod:`blotter.llm.bpe`), counts the surviving symbols, and looks up the rest.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from blotter.llm.bpe import Merges
from blotter.llm.words import distinct, sums
from blotter.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
#: Token counts above this are marked.
TOKEN_LIMIT = 4096
#: Words a Python worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 400_000
SPACE = "▁"


class PieceCounter:
    """Counts the pieces that a SentencePiece BPE model makes of a text.

    For models with an identity normalizer, a dummy space before the text and
    byte fallback: a character the model lacks counts once per UTF-8 byte.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {
            model.id_to_piece(i): i
            for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        if any(SPACE in p[1:] and set(p) != {SPACE} for p in pieces):
            raise ValueError("the model has pieces that span words")
        scores = sorted({-model.get_score(i) for i in pieces.values()})
        rank = {score: r for r, score in enumerate(scores)}
        table = [
            (pieces[p[:k]], pieces[p[k:]], rank[-model.get_score(i)], i)
            for p, i in pieces.items()
            for k in range(1, len(p))
            if p[:k] in pieces and p[k:] in pieces
        ]
        self.merges = Merges(*zip(*table), model.get_piece_size())
        self.symbol = np.full(0x110000, -1, np.int32)
        for p, i in pieces.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
        self.known: dict[str, int] = {}

    def _learn(self, words: list[str]) -> None:
        """Merge new words, each with one space before it, and remember their counts."""
        text = "".join([" " + w for w in words]).replace(" ", SPACE)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        symbols = self.symbol[points]
        n_bytes = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        extra = np.add.reduceat(np.where(symbols < 0, n_bytes - 1, 0), np.cumsum(lengths) - lengths)
        self.known.update(zip(words, (self.merges.apply(symbols, lengths)[1] + extra).tolist()))

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of pieces of each text; 0 for NULL and empty texts."""
        # the model cannot tell its own space sign from a space
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), SPACE, " ")
        wide = pc.or_(pc.match_substring(texts, "  "), pc.starts_with(texts, " ")).to_numpy(False)
        out = np.zeros(len(texts), np.int64)
        if not wide.all():
            out[~wide] = self._sum(pc.split_pattern(texts.filter(pa.array(~wide)), " "))
        if wide.any():  # a run of spaces stays with the word after it
            runs = [[w[1:] for w in re.findall(" +[^ ]*", " " + t)] for t in texts.filter(pa.array(wide)).to_pylist()]
            out[wide] = self._sum(pa.array(runs, pa.list_(pa.string())))
        out[pc.equal(texts, "").to_numpy(False)] = 0
        return out

    def _sum(self, lists: pa.ListArray) -> np.ndarray:
        words, which, offsets = distinct(lists)
        missing = [w for w in words if w not in self.known]
        if len(self.known) + len(missing) > REMEMBERED:
            self.known.clear()
            missing = words
        if missing:
            self._learn(missing)
        n = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return sums(n[which], offsets)


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """One counter per model and Python worker."""
    return PieceCounter(path)


def count_tokens(
    documents: DataFrame, model: str, limit: int = TOKEN_LIMIT, id_column: str = "doc_id"
) -> DataFrame:
    """Bytes and tokens of every document's whole text.

    Needs the columns ``doc_id`` and ``text``; others are ignored. NULL and empty
    texts have no bytes and no tokens. Repeated rows are counted each. ``model``
    is a path that every executor can read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                n = counter.count(part.column(1))
                n_bytes = pc.fill_null(pc.binary_length(part.column(1)), 0).cast(pa.int64())
                yield pa.record_batch(
                    [part.column(0), n_bytes, pa.array(n), pa.array(n > limit)],
                    names=["id", "n_bytes", "n_tokens", "over_limit"],
                )

    id_type = documents.schema[id_column].dataType.simpleString()
    schema = f"{id_column} {id_type}, n_bytes long, n_tokens long, over_limit boolean"
    return documents.select(id_column, "text").mapInArrow(count, schema)


def document_token_counts(
    spark: SparkSession, root: str, tokenizers: str | None = None
) -> DataFrame:
    """Size in bytes and tokens of every document, and which exceed the token limit.

    Columns: doc_id, n_bytes, n_tokens, over_limit. ``tokenizers`` is the folder
    of vocabulary files, by default the one TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, root, "documents"), os.path.join(folder, MODEL))
