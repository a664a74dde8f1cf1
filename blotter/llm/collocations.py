"""Phrases whose words occur together far more often than apart, per language.

Every word starts one window: itself and the words after it in columns w1 to w5,
ended early where its piece of text ends. Only these longest windows are counted.
A phrase of k words is the first k columns of the windows that start with it, so
one ROLLUP over the counted windows gives the counts of all shorter phrases.

Most windows of natural text are unique. A phrase can only be frequent if every
two and every three neighbouring words in it are, so a window also ends before its
first rare pair or triple. Which ones are frequent is told by bitmaps of fixed size:
a rare phrase that shares a bit with a frequent one costs time, but changes no count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import U64, Words, join, slices
from blotter.session import materialize
from blotter.sources.tables import read_table

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
UNKNOWN_LANG = "und"
#: 1000 times how much more often the parts meet than by chance, rounded down; exact to 38 digits.
SCORE = "CAST(1000 AS DECIMAL(38,0)) * a * n DIV (CAST(l AS DECIMAL(38,0)) * r)"
#: A bitmap of frequent phrases has 2 ** FILTER_BITS bits (16 MB at most).
FILTER_BITS = 27
#: Phrases are counted for the bitmaps by this many bits of their fingerprints.
PRINT_BITS = 40

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?\n\v\f\r"]] = True
_BETWEEN = _ENDS_PIECE.copy()
_BETWEEN[[0x20, 0x09]] = True
_COLUMNS = [f"w{k}" for k in range(1, LONGEST + 1)]


class _Pieces:
    """The lower-cased words of a batch of (lang, text), and which follow each other in a piece."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = words = Words(batch.column(1), lower=True, between=_BETWEEN)
        self.prints = words.fingerprints()
        langs = batch.column(0).dictionary_encode()
        self.langs = langs.dictionary
        self.lang = np.repeat(langs.indices.to_numpy(), words.counts())
        ended = np.concatenate([[0], np.cumsum(_ENDS_PIECE[words.data])])
        # the last word has no next one
        self.joined = np.zeros(len(words), bool)
        if len(words):
            self.joined[:-1] = ended[words.end[:-1]] == ended[words.start[1:]]
            self.joined[words.first[1:][np.diff(words.first) > 0] - 1] = False
        codes = [zlib.crc32(lang.encode()) for lang in self.langs.to_pylist()]
        self.salt = np.array(codes, U64)

    def frequent(self, size: int, bitmap: np.ndarray) -> np.ndarray:
        """For every word: do ``size`` words from it on stand in one piece and in the bitmap?"""
        at = np.flatnonzero(self.linked(size))
        place = self.phrase(at, size) >> U64(PRINT_BITS - FILTER_BITS)
        found = np.zeros(len(self.words), bool)
        found[at] = bitmap[place >> U64(6)] >> (place & U64(63)) & U64(1)
        return found

    def linked(self, size: int) -> np.ndarray:
        """For every word: are it and the next ``size`` - 1 words in one piece?"""
        linked = self.joined.copy()
        for k in range(1, size - 1):
            linked[:-k] &= self.joined[k:]
        return linked

    def phrase(self, at: np.ndarray, size: int) -> np.ndarray:
        """A short fingerprint of language and ``size`` words from each given word on."""
        value = self.salt[self.lang[at]]
        for k in range(size):
            value = join(value, self.prints[at + k])
        return value >> U64(64 - PRINT_BITS)


def _frequent_phrases(texts: DataFrame, size: int, min_count: int, pairs: Broadcast | None = None) -> Broadcast:
    """The bitmap of phrases of ``size`` words that occur ``min_count`` times or more.

    With the bitmap of frequent pairs, triples holding a rare pair are passed over.
    At most 2 ** (FILTER_BITS - 6) rows reach the driver, whatever the input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            pieces = _Pieces(batch)
            possible = pieces.linked(size)
            if pairs:
                frequent = pieces.frequent(2, pairs.value)
                possible[:-1] &= frequent[:-1] & frequent[1:]
            phrase, n = np.unique(pieces.phrase(np.flatnonzero(possible), size), return_counts=True)
            yield pa.record_batch([pa.array(phrase.view(np.int64)), pa.array(n)], names=["phrase", "n"])

    place = F.shiftright("phrase", PRINT_BITS - FILTER_BITS)
    bits = (
        texts.mapInArrow(count, "phrase long, n long")
        .groupBy("phrase")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
        .select(F.shiftright(place, 6).alias("at"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        .groupBy("at")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[bits.column("at").to_numpy()] = bits.column("bits").to_numpy()
    return texts.sparkSession.sparkContext.broadcast(bitmap.view(U64))


def longest_windows(texts: DataFrame, min_count: int) -> DataFrame:
    """The counted windows: lang, w1 to w5 (NULL after the window's end) and n."""
    pairs = _frequent_phrases(texts, 2, min_count)
    triples = _frequent_phrases(texts, 3, min_count, pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            pieces = _Pieces(batch)
            words = pieces.words
            if not len(words):
                continue
            # how many words follow a window's first: one in a frequent pair, then more in frequent triples
            unbroken = pieces.frequent(2, pairs.value)
            triple = pieces.frequent(3, triples.value)
            joints = unbroken.astype(np.int8)
            for k in range(LONGEST - 2):
                unbroken[: len(words) - k] &= triple[k:]
                unbroken[len(words) - k :] = False
                joints += unbroken
            # equal windows of the batch become one row, told apart by 64 bits
            key = join(pieces.prints, pieces.lang.astype(U64))
            for k in range(1, LONGEST):
                longer = np.flatnonzero(joints >= k)
                key[longer] = join(key[longer], pieces.prints[longer + k])
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            columns = [pieces.langs.take(pa.array(pieces.lang[first]))]
            # every distinct word becomes text once
            _, example, which = np.unique(pieces.prints, return_index=True, return_inverse=True)
            data = words.data.tobytes()
            spelled = [data[a:b] for a, b in zip(words.start[example].tolist(), words.end[example].tolist())]
            spelled = pa.array(spelled, pa.binary()).cast(pa.string())
            for k in range(LONGEST):
                here = joints[first] >= k
                at = which[np.where(here, first + k, 0)]
                columns.append(spelled.take(pa.array(at, mask=~here)))
            yield pa.record_batch([*columns, pa.array(n)], names=["lang", *_COLUMNS, "n"])

    schema = ", ".join(f"{c} string" for c in ["lang", *_COLUMNS]) + ", n long"
    return texts.mapInArrow(count, schema).groupBy("lang", *_COLUMNS).agg(F.sum("n").alias("n"))


def phrase_counts(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """lang, phrase, size (in words) and n of every phrase of up to five words that
    occurs at least ``min_count`` times, and a row of size 0 with all words of a language.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"), "text")
    windows = longest_windows(texts.where("text IS NOT NULL"), min_count)
    size = F.lit(LONGEST) - F.bit_count(F.grouping_id())
    counts = (
        windows.rollup("lang", *_COLUMNS)
        .agg(F.sum("n").alias("n"), size.alias("size"), F.grouping("lang").alias("all_langs"))
        .where("all_langs = 0")
    )
    # A window that ended before its k-th word says nothing about phrases of k words.
    filled = F.size(F.array_compact(F.array(*_COLUMNS))) == F.col("size")
    frequent = (F.col("n") >= min_count) | (F.col("size") == 0)
    return counts.where(filled & frequent).select("lang", F.concat_ws(" ", *_COLUMNS).alias("phrase"), "size", "n")


def find_collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases per language by how much more often their parts meet than by chance.

    Needs ``text`` and ``lang`` (NULL counts as 'und'); other columns are ignored.
    A-Z are lower-cased; phrases don't reach over punctuation or line ends. For a
    phrase found ``a`` times and cut into parts found ``l`` and ``r`` times among
    ``n`` words, the score is floor(1000 * a * n / (l * r)) at the weakest cut. A
    phrase that only occurs inside one longer phrase is left out. Columns: lang,
    rank, phrase, a, l, r, n, score. Repeated rows count each; NULL and empty
    texts have no words; an empty table gives an empty result.
    """
    counts = materialize(phrase_counts(documents, min_count), "phrases")
    phrases = counts.where("size > 0").select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang",
        "phrase",
        "a",
        "k",
        F.array_join(F.slice(words, 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ").alias("rest"),
    )
    # stored on its own, so that Spark sees how small it is
    total = materialize(counts.where("size = 0").select("lang", "n"), "words-per-lang")
    measured = (
        materialize(cuts, "cuts")
        .join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(total, "lang")
    )
    scored = measured.withColumn("score", F.expr(SCORE)).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    # every phrase of two or more words inside a longer candidate, with that one's count
    at = F.explode(F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> struct(i, m))))"))
    inner = (
        candidates.where("size > 2")
        .withColumn("at", at)
        .select("lang", F.array_join(F.slice(words, F.col("at.i"), F.col("at.m")), " ").alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    kept = scored.join(inner, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = kept.selectExpr(
        "*", "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS place"
    ).where(F.col("place") <= top)
    return ranked.select("lang", F.col("place").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in the documents of each language.

    Columns: lang, rank, phrase, a, l, r, n, score.
    """
    return find_collocations(read_table(spark, root, "documents"))
