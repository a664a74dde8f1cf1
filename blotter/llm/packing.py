"""Packing of tokenized documents into sequences of fixed length, best-two-fit.

Token ids are made once, in the tasks that read the text; only the pieces'
lengths are shuffled. Pieces are dealt at random into groups of bounded size,
each packed on its own: a group is large enough that its last, partly filled
sequence is the only loss against packing everything together.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bpe import Merges
from blotter.llm.words import distinct, gather, sums
from blotter.session import materialize
from blotter.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 2048
#: The token that ends every document.
END_ID = 0
#: Pieces packed by one task.
GROUP_PIECES = 150_000
#: Words a Python worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 400_000
#: Words with characters beyond the Latin letters, control characters, apostrophes
#: (contractions) or special tokens are encoded by the library.
_ODD = re.compile(r"[^ -&(-~¡-įı-ɏ]|<\|")


class WordIds:
    """Token ids of texts under a lower-casing byte-level BPE with word ends.

    Gives the ids of ``tokenizers`` for the file at ``path``. White space never
    reaches a token, so each distinct word is encoded once per worker.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.merges = Merges(
            [vocab[a] for a, _ in pairs],
            [vocab[b] for _, b in pairs],
            range(len(pairs)),
            [vocab[a + b] for a, b in pairs],
            len(vocab),
        )
        # Byte-level vocabularies write a printable byte as its Latin-1
        # character and the others, in order, as the characters from U+0100.
        printable = [b for b in range(256) if 0x21 <= b <= 0x7E or b >= 0xA1 and b != 0xAD]
        other = [b for b in range(256) if b not in printable]
        sign = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(other)}
        self.inner = np.array([vocab[sign[b]] for b in range(256)], np.int32)
        self.last = np.array([vocab[sign[b] + "</w>"] for b in range(256)], np.int32)
        kinds = {"L": 1, "N": 2, "Z": 0}
        self.kind = np.array([kinds.get(unicodedata.category(chr(c))[0], 3) for c in range(0x250)])
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        begin = np.cumsum([0] + [len(w) + 1 for w in words])
        if odd := {m.start() for m in _ODD.finditer(" ".join(words))}:
            odd = set((np.searchsorted(begin, sorted(odd), side="right") - 1).tolist())
            strange = [words[i] for i in odd]
            encoded = self.library.encode_batch(strange, add_special_tokens=False)
            self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(strange, encoded))
            words = [w for i, w in enumerate(words) if i not in odd]
            begin = np.cumsum([0] + [len(w) + 1 for w in words])
        text = " ".join(words).lower()
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if not len(points):
            self.known.update((w, b"") for w in words)  # at most the empty word, which blank edges give
            return
        # A run of letters, a run of signs and every digit is encoded on its own.
        kind = self.kind[points]
        starts = kind != 0
        starts[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == 2)
        start = np.flatnonzero(starts)
        solid = np.cumsum(np.where(kind != 0, 1 + (points > 0x7F), 0))  # at most two bytes each
        final = np.r_[solid[start[1:] - 1], solid[-1]] - 1
        data = np.frombuffer(text.replace(" ", "").encode(), np.uint8)
        symbols = self.inner[data]
        symbols[final] = self.last[data[final]]
        ids, n = self.merges.apply(symbols, np.diff(final, prepend=-1))
        word = np.searchsorted(begin, start, side="right") - 1
        cut = np.cumsum(np.bincount(word, n, minlength=len(words)).astype(np.int64) * 4).tolist()
        packed = ids.astype("<u4").tobytes()
        self.known.update(zip(words, [packed[a:b] for a, b in zip([0] + cut, cut)]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's start.

        NULL texts have no ids.
        """
        lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
        words, which, offsets = distinct(lists)
        missing = [w for w in words if w not in self.known]
        if len(self.known) + len(missing) > REMEMBERED:
            self.known.clear()
            missing = words
        self._learn(missing)
        found = list(map(self.known.__getitem__, words))
        length = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), "<u4")
        n = length[which]
        start = (np.cumsum(length) - length)[which]
        return ids[gather(start, n)], np.concatenate([[0], np.cumsum(sums(n, offsets))])


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One encoder per file and Python worker."""
    return WordIds(path)


def pack(lengths: list[int] | np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-two-fit: a bin number and an offset for every length.

    Each bin is filled greedily with the longest item that still fits. If a gap
    remains, the bin's smallest item is given back when two others fill the
    widened gap more tightly. Lengths must lie between 1 and ``capacity``.
    """
    lengths = np.asarray(lengths, np.int64)
    waiting: dict[int, list[int]] = defaultdict(list)
    for i in np.argsort(-lengths, kind="stable").tolist():
        waiting[int(lengths[i])].append(i)
    # Bit l of `there` says that an item of length l waits; `mirrored` holds the
    # same from the other end, so that one AND finds all pairs of a given sum.
    there = sum(1 << n for n in waiting)
    mirrored = sum(1 << (capacity - n) for n in waiting)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(n: int) -> int:
        nonlocal there, mirrored
        item = waiting[n].pop()
        if not waiting[n]:
            there ^= 1 << n
            mirrored ^= 1 << (capacity - n)
        return item

    def give_back(item: int, n: int) -> None:
        nonlocal there, mirrored
        waiting[n].append(item)
        there |= 1 << n
        mirrored |= 1 << (capacity - n)

    number = 0
    while there:
        gap, items = capacity, []
        while fitting := there & ((1 << (gap + 1)) - 1):
            n = fitting.bit_length() - 1
            items.append((take(n), n))
            gap -= n
        if gap and len(items) > 1:
            smallest, n = items[-1]
            for total in range(gap + n, n, -1):
                pairs = there & (mirrored >> (capacity - total)) & ((1 << total) - 1)
                if not total % 2 and pairs >> (total // 2) & 1 and len(waiting[total // 2]) < 2:
                    pairs ^= 1 << (total // 2)
                if pairs:
                    a = pairs.bit_length() - 1
                    items[-1:] = [(take(a), a), (take(total - a), total - a)]
                    give_back(smallest, n)
                    break
        at = 0
        for item, n in items:
            bins[item], offsets[item] = number, at
            at += n
        number += 1
    return bins, offsets


def tokenized_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's ids, ended by END_ID and cut where longer than ``capacity``.

    One row per piece: doc_id, piece, start, length, and the CRC-32 of its ids
    as little-endian unsigned 32-bit integers. NULL and empty texts give one
    piece holding only the end token.
    """
    end = END_ID.to_bytes(4, "little")
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                row, piece, length, crc = [], [], [], []
                all_ids, first = encoder.encode(part.column(1))
                for r in range(part.num_rows):
                    ids = all_ids[first[r] : first[r + 1]].tobytes() + end
                    for k in range(0, len(ids), step):
                        chunk = ids[k : k + step]
                        row.append(r)
                        piece.append(k // step)
                        length.append(len(chunk) // 4)
                        crc.append(zlib.crc32(chunk))
                pieces = pa.array(piece, pa.int32())
                yield pa.record_batch(
                    [
                        part.column(0).take(pa.array(row, pa.int64())),
                        pieces,
                        pa.array(np.array(piece, np.int64) * capacity),
                        pa.array(length, pa.int64()),
                        pa.array(crc, pa.int64()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns the pieces
    of :func:`tokenized_pieces` with ``sequence_id`` and ``offset``, the piece's
    place in its sequence. Repeated rows are packed each; an empty table gives
    an empty result.
    """
    pieces = materialize(tokenized_pieces(documents, tokenizer, capacity), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    out = [f.name for f in pieces.schema]

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = pack(table.column("length").to_numpy(), capacity)
        base = table.column("packing_group")[0].as_py() << 40
        return (
            table.select(out)
            .append_column("sequence_id", pa.array(bins + base))
            .append_column("offset", pa.array(offsets))
        )

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return (
        pieces.withColumn("packing_group", dealt)
        .groupBy("packing_group")
        .applyInArrow(pack_group, f"{fields}, sequence_id long, offset long")
    )


def packed_documents(
    spark: SparkSession, root: str, tokenizers: str | None = None
) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    ``tokenizers`` is the folder of vocabulary files, by default the one
    TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, root, "documents"), os.path.join(folder, TOKENIZER))
