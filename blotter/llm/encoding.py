"""Byte-level BPE token ids of documents, with chunks of text reused between them.

Texts are cut where a rolling hash of the last bytes says so, so a passage that
several documents share falls into the same chunks in all of them. Each chunk is
encoded once per Python worker. At a join of two chunks the ids may be wrong, as
a word can lie across it. The text around each join is therefore encoded again,
out to the nearest places on both sides where every encoding starts a new token.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.llm.words import U64, mix, slices
from blotter.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
#: A chunk has this many bytes on average; a power of two.
CHUNK_BYTES = 512
#: Text bytes whose ids a Python worker remembers before it starts afresh.
REMEMBERED_BYTES = 32 << 20
#: How byte-level vocabularies cut a text into words before they merge.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Where white space follows a printable ASCII character, every encoding starts a token.
_FIRST_START = re.compile(rb"[!-~](?=[ \n])")
_LAST_START = re.compile(rb".*[!-~](?=[ \n])", re.S)
#: Characters whose class may differ between versions of Unicode, and special tokens.
_ODD = re.compile(r"[^\x00-ɏ‐-‧€]|<\|")


def cut_points(data: np.ndarray) -> np.ndarray:
    """Where chunks end in UTF-8 bytes, decided by the eight bytes before each place."""
    window = data.astype(U64)
    for width in (1, 2, 4):
        window[width:] |= window[:-width] << U64(8 * width)
    here = np.flatnonzero(mix(window) & U64(CHUNK_BYTES - 1) == 0) + 1
    here = here[here < len(data)]
    return here[data[here] & 0xC0 != 0x80]  # never inside a character


class ChunkEncoder:
    """Encodes and decodes as the ``tokenizers`` library does with the file at ``path``.

    The file must hold a byte-level BPE whose ids are in merge order.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        # Byte-level vocabularies write a printable byte as its Latin-1
        # character and the others, in order, as the characters from U+0100.
        printable = [b for b in range(256) if 0x21 <= b <= 0x7E or b >= 0xA1 and b != 0xAD]
        other = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.fast = tiktoken.Encoding("chunks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.bytes_of |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.known: dict[bytes, tuple] = {}
        self.remembered = 0

    def _ids(self, text: bytes) -> bytes:
        """The ids of a text on its own, as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        text = text.decode()
        if _ODD.search(text):
            ids = self.library.encode(text, add_special_tokens=False).ids
        else:
            ids = self.fast.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    def _remember(self, text: bytes, value: tuple) -> tuple:
        self.remembered += len(text) + 100
        if self.remembered > REMEMBERED_BYTES:
            self.known.clear()
            self.remembered = 0
        self.known[text] = value
        return value

    def _chunk(self, text: bytes) -> tuple:
        """Text before the first sure token start, ids up to the last, text after it.

        A chunk without a sure start is all text.
        """
        first = _FIRST_START.search(text)
        if not first:
            return self._remember(text, (text, None, b""))
        a, b = first.end(), _LAST_START.match(text).end()
        return self._remember(text, (text[:a], self._ids(text[a:b]), text[b:]))

    def encode(self, chunks: list[bytes]) -> bytes:
        """The ids of the text that the chunks make up."""
        out, open_text = [], b""
        known = self.known
        for chunk in chunks:
            head, ids, tail = known.get(chunk) or self._chunk(chunk)
            open_text += head
            if ids is not None:
                out.append(self._ids(open_text))
                out.append(ids)
                open_text = tail
        out.append(self._ids(open_text))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The text of the ids, special tokens included, in UTF-8."""
        text = b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.decode(errors="replace").encode()


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """One encoder per file and Python worker."""
    return ChunkEncoder(path)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids, the token ids of every text as little-endian unsigned 32-bit integers.

    Needs ``doc_id`` and ``text``; other columns are ignored. Whole texts are
    encoded, special tokens in them recognised. NULL and empty texts have no ids;
    repeated rows stay; an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer)
        for batch in slices(batches, "text"):
            texts = batch.column(1).cast(pa.binary()).fill_null(b"").to_pylist()
            data = b"".join(texts)
            ends = np.cumsum([0] + [len(t) for t in texts])
            cuts = np.union1d(cut_points(np.frombuffer(data, np.uint8)), ends)
            first = np.searchsorted(cuts, ends).tolist()
            cuts = cuts.tolist()
            ids = []
            for a, b in zip(first, first[1:]):
                ids.append(encoder.encode([data[s:e] for s, e in zip(cuts[a:b], cuts[a + 1 : b + 1])]))
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids and text, from the result of :func:`encode_documents`; no ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer)
        for batch in slices(batches, "ids"):
            texts = [encoder.decode(ids or b"") for ids in batch.column(1).to_pylist()]
            yield batch.append_column("text", pa.array(texts, pa.binary()).cast(pa.string()))

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids binary, text string")


def document_encodings(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256. ``tokenizers`` is the
    folder of vocabulary files, by default the one TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    encoded = encode_documents(read_table(spark, root, "documents"), tokenizer)
    return decode_documents(encoded, tokenizer).selectExpr(
        "doc_id", "CAST(length(ids) / 4 AS LONG) AS n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(text, 256) AS decoded_sha256"
    )
