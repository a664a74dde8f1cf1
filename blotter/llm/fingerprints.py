"""Context-triggered piecewise hashing: fingerprints that change little when a text does.

A rolling hash over a few bytes decides where a text is cut, so an edit moves
only the cuts near it. Every piece adds one character to the fingerprint, and
two fingerprints are compared by edit distance. The block size, a power of two,
follows the text's length; a fingerprint holds the characters for its own block
size and for the next, so texts of up to about twice the length are comparable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.words import join, mix, slices
from blotter.session import materialize
from blotter.sources.tables import read_table

#: A fingerprint has about this many characters for its own block size, or up to twice as many.
TARGET = 48
_SIGNS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def fingerprints(texts: list[bytes]) -> list[str]:
    """``level:signature:signature`` of each text, for block sizes 2**level and twice that.

    Depends on the text's bytes alone. An empty text gives ``0::``.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(size) - size
    values = _BYTE_VALUE[data]
    for back in (1, 2, 4):  # a hash of the last eight bytes
        rolled = values.copy()
        rolled[back:] = join(values[:-back], values[back:]) if len(values) > back else values[back:]
        values = rolled
    for i in range(7):  # bytes before a text's start play no part
        at = first[size > i] + i
        head = np.zeros(len(at), np.uint64)
        for j in range(i + 1):
            head = join(head, _BYTE_VALUE[data[at - i + j]])
        values[at] = head
    content = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    out = []
    for start, n in zip(first.tolist(), size.tolist()):
        level = max(0, (n // TARGET).bit_length() - 1)
        own = values[start : start + n]
        cuts = np.flatnonzero(own & np.uint64((1 << level) - 1) == 0) + 1
        coarse = cuts[own[cuts - 1] & np.uint64(1 << level) == 0]
        signatures = []
        for ends in (cuts, coarse):
            ends = np.unique(np.r_[ends, n]) if n else ends
            pieces = np.diff(content[start + np.r_[0, ends]])
            signatures.append(_SIGNS[mix(pieces) >> np.uint64(58)].tobytes().decode())
        out.append(f"{level}:{signatures[0]}:{signatures[1]}")
    return out


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, 0 to 1; 0 where their block sizes are incompatible."""
    a, b = F.split(a, ":"), F.split(b, ":")
    level_a, level_b = a[0].cast("int"), b[0].cast("int")

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest == 0, 1.0).otherwise(1 - F.levenshtein(x, y) / longest)

    return (
        F.when(level_a == level_b, alike(a[1], b[1]))
        .when(level_a == level_b + 1, alike(a[1], b[2]))
        .when(level_a + 1 == level_b, alike(a[2], b[1]))
        .otherwise(0.0)
    )


def _edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the beginning of another."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def _rows(ids: list, texts: list[str], following: list[str]) -> dict[str, list]:
    edited = [_edited(t, f).encode("utf-8", "replace") for t, f in zip(texts, following)]
    marks = fingerprints([t.encode("utf-8", "replace") for t in [*texts, following[-1]]])
    return {
        "doc_id": ids,
        "n_chars": [len(t) for t in texts],
        "edited_sha256": [hashlib.sha256(e).hexdigest() for e in edited],
        "fingerprint": marks[:-1],
        "edited_fingerprint": fingerprints(edited),
        "next_fingerprint": marks[1:],
    }


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of all documents, and how they hold up under an edit.

    The edit replaces the last quarter of a document (in characters) by the
    beginning of the next document in order of ``doc_id``; after the last comes
    the first. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next: the likeness of the document's
    fingerprint to that of the edited text and to that of the next document.
    NULL texts count as empty. Rows repeating a ``doc_id`` follow one another.

    The text is shuffled once, by ranges of ``doc_id``. Only the first and last
    row of each range wait for their neighbour in another range.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, next_fingerprint string, part int, is_first boolean, text string"
    )

    def edge(part: int, is_first: bool, doc_id, text: str, target: pa.Schema) -> pa.RecordBatch:
        row = {"doc_id": doc_id, "part": part, "is_first": is_first, "text": text}
        return pa.RecordBatch.from_pylist([row], schema=target)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, target = None, None
        for batch in slices(batches, "text"):
            if target is None:
                target = pa.schema(
                    [("doc_id", batch.schema.field(0).type), ("n_chars", pa.int64())]
                    + [(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint")]
                    + [("part", pa.int32()), ("is_first", pa.bool_()), ("text", pa.string())]
                )
            part = batch.column(2)[0].as_py()
            ids = batch.column(0).to_pylist()
            texts = pc.fill_null(batch.column(1).cast(pa.string()), "").to_pylist()
            if before is None:
                yield edge(part, True, ids[0], texts[0], target)
            else:
                ids, texts = [before[0], *ids], [before[1], *texts]
            before = ids[-1], texts[-1], part
            if len(ids) > 1:
                rows = _rows(ids[:-1], texts[:-1], texts[1:])
                rows |= {c: [None] * (len(ids) - 1) for c in ("part", "is_first", "text")}
                yield pa.RecordBatch.from_pydict(rows, schema=target)
        if before is not None:
            yield edge(before[2], False, before[0], before[1], target)

    ordered = (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("part", F.spark_partition_id())
    )
    found = materialize(ordered.mapInArrow(scan, schema), "fingerprints")
    edges = found.where("part IS NOT NULL")
    firsts = edges.where("is_first")
    # one small row per range: which range comes next, with the first after the last
    order = Window.partitionBy(F.lit(0)).orderBy("part")
    around = Window.partitionBy(F.lit(0))
    following = firsts.select("part").select(
        "part", F.coalesce(F.lead("part").over(order), F.min("part").over(around)).alias("next_part")
    )
    pairs = (
        edges.where("NOT is_first")
        .join(following, "part")
        .select("doc_id", "text", "next_part")
        .join(firsts.select(F.col("part").alias("next_part"), F.col("text").alias("next_text")), "next_part")
        .select("doc_id", "text", "next_text")
    )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, after in zip(*(c.to_pylist() for c in batch.columns)):
                rows = _rows([doc_id], [text], [after])
                ids = pa.array([doc_id], batch.schema.field(0).type)
                yield pa.record_batch([ids, *(pa.array(v) for k, v in rows.items() if k != "doc_id")], names=list(rows))

    columns = list(dict.fromkeys(found.columns[:6]))
    done = found.where("part IS NULL").select(columns)
    ended = pairs.mapInArrow(finish, schema.split(", part")[0])
    return done.unionByName(ended).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """A fingerprint per document, and how well it recognises an edited copy.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.
    """
    return fingerprint_documents(read_table(spark, root, "documents"))
