"""Repeated passages across documents, by counting blocks and windows of words.

Every text is cut into blocks at content-defined anchors, so two copies of a
passage are cut alike wherever they stand, and each block is indexed by
fingerprint. Blocks that the index holds more than once are repeated. Where a
passage ends, the block there is shared only in part; its runs of ``WINDOW``
words are then checked one by one. What the blocks and these checks cover is exactly what lies in a run of ``WINDOW`` words that
also starts somewhere else.

Only fingerprints are compared (64 bits each, two per block), and the text itself
is shuffled once. Counts are partly aggregated before each shuffle and joins can
split skewed keys, so a passage found in a third of all documents is no hot spot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import Words, gather, join, runs, slices, within_rows
from blotter.session import materialize
from blotter.sources.tables import read_table

#: Words in the shortest passage that counts as repeated.
WINDOW = 35
#: Words in an anchor; every window holds WINDOW - ANCHOR + 1 candidates for its anchor.
ANCHOR = 8
_PLACE_BITS = np.uint64(32)

BLOCKS = "row long, at int, n int, anchor long, block long"


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all runs of WINDOW words, which are valid, and all anchors' fingerprints."""
    prints = words.fingerprints()
    return runs(prints, WINDOW), within_rows(words.first, WINDOW), runs(prints, ANCHOR)


def _cut(words: Words) -> tuple[np.ndarray, ...]:
    """The reference blocks of all texts: row, first window, windows, anchor and block fingerprint.

    A window's anchor is the run of ANCHOR words with the smallest fingerprint in
    it, the first of equals; neighbouring windows with the same anchor make a block.
    """
    windows, inside, anchors = _windows(words)
    starts = np.flatnonzero(inside)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    keys = (anchors >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(anchors), dtype=np.uint64)
    span, size = WINDOW - ANCHOR + 1, 1
    while size * 2 <= span:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    keys = np.minimum(keys[: len(keys) - (span - size)], keys[span - size :])
    place = (keys[starts] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    row = np.searchsorted(words.first, starts, side="right") - 1
    new = np.r_[True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])]
    begin = np.flatnonzero(new)
    end = np.r_[begin[1:], len(starts)] - 1
    # The first and the last window overlap, so together they cover the block.
    block = join(windows[starts[begin]], windows[starts[end]] + (end - begin).astype(np.uint64))
    at = starts[begin] - words.first[row[begin]]
    return row[begin], at, end - begin + 1, anchors[place[begin]].view(np.int64), block.view(np.int64)


def _reference_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        row, at, n, anchor, block = _cut(Words(batch.column(1)))
        yield pa.record_batch(
            [batch.column(0).take(pa.array(row)), pa.array(at, pa.int32()), pa.array(n, pa.int32()), pa.array(anchor), pa.array(block)],
            names=["row", "at", "n", "anchor", "block"],
        )


def _starts(spans: pa.ListArray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Window starts listed as (at, n) stretches per text: text and position among all words."""
    offsets = spans.offsets.to_numpy()
    flat = spans.flatten()
    at, n = flat.field("at").to_numpy(), flat.field("n").to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(spans)), np.diff(offsets))
    return np.repeat(row, n), gather(at + words.first[row], n)


def _boundary_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = Words(batch.column(1))
        row, start = _starts(batch.column(2), words)
        prints = runs(words.fingerprints(), WINDOW)[start]
        yield pa.record_batch(
            [
                batch.column(0).take(pa.array(row)),
                pa.array(start - words.first[row], pa.int32()),
                pa.array(prints.view(np.int64)),
            ],
            names=["row", "at", "phrase"],
        )


def _keyed(documents: DataFrame) -> DataFrame:
    """Documents with a number per distinct (doc_id, text)."""
    return documents.withColumn("row", F.xxhash64("doc_id", "text"))


def _spans(found: DataFrame) -> DataFrame:
    """All stretches of one text in one row; their number is bounded by the text's length."""
    return found.groupBy("row").agg(F.collect_list(F.struct("at", "n")).alias("spans"))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Where windows start that also start elsewhere: row (see :func:`_keyed`) and spans of (at, n)."""
    texts = _keyed(documents.select("doc_id", "text")).select("row", "text")
    blocks = materialize(texts.where("text IS NOT NULL").mapInArrow(_reference_blocks, BLOCKS), "blocks")
    # stored before it is joined, so that Spark can split the blocks of a hot anchor
    shared = materialize(blocks.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    candidates = materialize(blocks.join(shared, "anchor", "left_semi"), "shared-blocks")
    index = candidates.groupBy("anchor", "block").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "at", "n")).alias("example")
    )
    index = materialize(index, "block-index")
    whole = candidates.join(index.where("times > 1").select("anchor", "block"), ["anchor", "block"], "left_semi")
    # A block found once may still share windows with others of the same anchor;
    # one example of each of those is enough to compare with.
    partial = index.where("times = 1").select("anchor").distinct()
    edges = index.join(partial, "anchor", "left_semi").select("example.*")
    phrases = materialize(
        texts.join(_spans(edges), "row").mapInArrow(_boundary_windows, "row long, at int, phrase long"), "phrases"
    )
    twice = materialize(phrases.groupBy("phrase").count().where("count > 1").select("phrase"), "repeated-phrases")
    single = phrases.join(twice, "phrase", "left_semi").select("row", "at", F.lit(1).alias("n"))
    return _spans(whole.select("row", "at", "n").unionByName(single))


def _covered(spans: pa.ListArray, words: Words) -> np.ndarray:
    """Which words lie in a listed window."""
    _, start = _starts(spans, words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + WINDOW, -1)
    return np.cumsum(change)[:-1] > 0


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Documents without the passages of WINDOW words or more that occur more than once.

    Every occurrence goes, also within one text. All columns stay as they are but
    ``text``: the kept words with the white space after them, and ``n_chars``, if
    there is one, its new length. NULL texts stay NULL; a text that is one
    repeated passage becomes empty. Repeated rows are repeats of each other.
    """
    columns = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column(0))
            gone = _covered(batch.column(1), words)
            # from a removed word's start to the next word's start, or the text's end
            after = np.r_[words.start[1:], len(words.data)]
            last = words.first[1:][np.diff(words.first) > 0] - 1
            after[last] = words.offsets[1:][np.diff(words.first) > 0]
            keep = np.ones(len(words.data), bool)
            keep[gather(words.start[gone], (after - words.start)[gone])] = False
            total = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
            data = words.data[keep].tobytes()
            texts = [data[a:b] for a, b in zip(total, total[1:])]
            yield pa.record_batch([pa.array(texts, pa.binary()).cast(pa.string()), batch.column(2)], names=["text", "rest"])

    # the other columns travel as one, so that their names cannot clash with those used here
    rest = F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"]).alias("rest")
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("row"), "text", rest)
    marked = keyed.join(repeated_spans(documents), "row", "left").select("text", "spans", "rest")
    changed = marked.where("spans IS NOT NULL")
    schema = changed.select("text", "rest").schema
    new = changed.mapInArrow(cut, schema).select("text", "rest.*").select(columns)
    if "n_chars" in columns:
        new = new.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return marked.where("spans IS NULL").select("text", "rest.*").select(columns).unionByName(new)


def repeat_report(documents: DataFrame) -> DataFrame:
    """Per document: its words, how many :func:`remove_repeats` takes, and a digest of the rest.

    Columns: doc_id, n_words, n_removed and kept_sha256, the SHA-256 of the kept
    words joined by single spaces. NULL and empty texts have no words.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column(1))
            gone = _covered(batch.column(2).fill_null([]), words)
            kept = np.flatnonzero(~gone)
            length = words.end[kept] - words.start[kept] + 1
            # each kept word with one byte more, which becomes the space
            data = np.append(words.data, np.uint8(0x20))[gather(words.start[kept], length)]
            ends = np.cumsum(length)
            data[ends - 1] = 0x20
            first = np.searchsorted(kept, words.first)
            cut = np.concatenate([[0], ends])[first]
            raw = memoryview(data.tobytes())
            digests = [hashlib.sha256(raw[a : max(a, b - 1)]).hexdigest() for a, b in zip(cut.tolist(), cut[1:].tolist())]
            n = words.counts()
            yield pa.record_batch(
                [batch.column(0), pa.array(n), pa.array(n - np.diff(first)), pa.array(digests)],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    keyed = _keyed(documents.select("doc_id", "text"))
    marked = keyed.join(repeated_spans(documents), "row", "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(report, f"doc_id {id_type}, n_words long, n_removed long, kept_sha256 string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is passages of 35 words or more found elsewhere, too.

    Columns: doc_id, n_words, n_removed, kept_sha256.
    """
    return repeat_report(read_table(spark, root, "documents"))
