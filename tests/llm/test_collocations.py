"""Phrase scores against a plain count of every phrase."""

import re
from collections import Counter, defaultdict

import pytest

from blotter.llm import collocations

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().translate(LOWER)):
            words = re.findall(rb"[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inner = {
            p[i : i + m]
            for p, a in frequent.items()
            for m in range(2, len(p))
            for i in range(len(p) - m + 1)
            if a >= count[p[i : i + m]]
        }
        scored = []
        for p in frequent.keys() - inner:
            score, k = min((1000 * count[p] * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], b" ".join(p).decode(), count[p[:k]], count[p[k:]]))
        scored.sort(key=lambda s: (s[0], s[1], s[2].encode()))
        found += [(lang, i + 1, p, -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(scored[:top])]
    return sorted(found)


@pytest.mark.parametrize("min_count, top", [(2, 50), (5, 2000), (100, 2000)])
def test_phrases(odd_documents, min_count, top):
    rows = odd_documents.select("lang", "text").collect()
    found = sorted(tuple(r) for r in collocations.find_collocations(odd_documents, min_count, top).collect())
    assert found == plain(rows, min_count, top) and found


def test_products_beyond_64_bits(spark):
    # a count this large only comes from a very large corpus, so it is put in after counting
    n = 10**13
    row = spark.createDataFrame([(n, 7 * n, 3 * n, 2 * n)], "a long, n long, l long, r long")
    assert row.selectExpr(collocations.SCORE).first()[0] == 1000 * n * 7 * n // (3 * n * 2 * n)


def test_empty_table(odd_documents):
    assert collocations.find_collocations(odd_documents.where("false")).count() == 0
    assert collocations.find_collocations(odd_documents.where("text IS NULL")).count() == 0
