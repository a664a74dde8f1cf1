"""Token ids from reused chunks, against the tokenizers library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm import encoding

from tests.llm.conftest import odd_texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], encoding.TOKENIZER)


def test_ids_equal_the_library_and_decode_to_the_text(odd_documents, path):
    library = Tokenizer.from_file(path)
    encoded = encoding.encode_documents(odd_documents, path)
    rows = encoding.decode_documents(encoded, path).collect()
    assert len(rows) == len(odd_texts()) + 1
    for doc_id, ids, text in rows:
        expected = library.encode(odd_texts()[doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert text == library.decode(expected, skip_special_tokens=False) == (odd_texts()[doc_id] or "")
    assert encoding.encode_documents(odd_documents.where("false"), path).count() == 0


def test_any_cut_gives_the_same_ids(path):
    encoder = encoding.ChunkEncoder(path)
    text = "It's  a <|endoftext|> test,\n\n of 12 cuts — naïve ones too. ".encode() * 3
    whole = encoder.encode([text])
    for step in (1, 2, 3, 7, 20, 50):
        places = [i for i in range(0, len(text), step) if text[i] & 0xC0 != 0x80]
        chunks = [text[a:b] for a, b in zip(places, [*places[1:], len(text)])]
        assert encoder.encode(chunks) == whole


def test_every_latin_character_in_context(path):
    encoder = encoding.ChunkEncoder(path)
    for point in [*range(0x250), *range(0x2010, 0x2028), 0x20AC]:
        c = chr(point)
        text = f"a{c}b {c} {c}{c}1{c}  {c}\n{c}"
        assert encoder.encode([text.encode()]) == np.array(encoder.library.encode(text).ids, "<u4").tobytes()


def test_shared_passages_fall_into_the_same_chunks():
    rng = np.random.default_rng(5)
    shared, before = rng.integers(97, 122, 20_000, np.uint8), rng.integers(97, 122, 777, np.uint8)
    alone = encoding.cut_points(shared)
    inside = encoding.cut_points(np.r_[before, shared]) - len(before)
    assert set(alone[alone > 8]) == set(inside[inside > 8]) and len(alone) > 20
