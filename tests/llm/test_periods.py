"""Runs of repeated words, against a search of every period at every place."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from blotter.llm import periods


def all_runs(words):
    """Try every period: the longest stretches of words equal to those one period later."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            n = j - i + q
            if j > i and n >= max(6, 4 * q):
                if not any(words[i + d : i + n] == words[i : i + n - d] for d in range(1, q)):
                    found.append((i, n, q))
            i = max(j, i) + 1
    return sorted(found)


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(1)
    n_runs = 0
    for _ in range(1500):
        letters, n = rng.choice([1, 2, 3, 5]), rng.randint(0, 70)
        words = [rng.randrange(letters) for _ in range(n)]
        if n > 5:
            a, q = rng.randrange(n), rng.randint(1, n // 4)
            words[a:] = [words[a + (i - a) % q] if a + (i - a) % q < n else 0 for i in range(a, n)]
            words[rng.randrange(n)] = 9
        expected = all_runs(words)
        assert periods.find_runs(np.array([*words, 99])) == expected
        n_runs += len(expected)
    assert n_runs > 500


def test_successor_equals_a_scan():
    rng = np.random.default_rng(2)
    values = rng.permutation(300)
    tree = periods.WaveletTree(values)
    left, width, least = rng.integers(0, 250, 500), rng.integers(0, 50, 500), rng.integers(0, 600, 500)
    expected = [min((v for v in values[a : a + w] if v >= x), default=-1) for a, w, x in zip(left, width, least)]
    assert tree.successor(left, left + width, least).tolist() == expected


def test_report(odd_documents):
    texts = odd_documents.select("doc_id", "text").collect()
    expected = []
    for doc_id, text in texts:
        words = (text or "").encode().split()
        runs = all_runs(words)
        repeats = {i for s, n, q in runs for i in range(s + q, s + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in repeats)
        s, n, q = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        digests = [hashlib.sha256(x).hexdigest() for x in (lines.encode(), kept)]
        expected.append((doc_id, len(runs), s, n, q, n and 1000 * n // q, *digests))
    key = lambda r: r[0]
    report = sorted((tuple(r) for r in periods.run_report(odd_documents).collect()), key=key)
    assert report == sorted(expected, key=key)
    assert sum(r[1] for r in expected) == 3
    found = {r.doc_id: [tuple(x) for x in r.runs] for r in periods.document_runs(odd_documents).collect()}
    assert found == {doc_id: all_runs((text or "").encode().split()) for doc_id, text in texts}


def test_empty_table(odd_documents):
    assert periods.run_report(odd_documents.where("false")).count() == 0
    assert periods.document_runs(odd_documents.where("false")).count() == 0
