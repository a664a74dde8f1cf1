"""Each operator against a plain evaluation of its rule, on small rows made up for the tests."""

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from blotter.llm import contamination, fingerprints, html, jaccard, licenses, packing, repeats, tokens, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int"


def made_up_texts():
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "kltmr" for b in ("an", "ör", "is", "u", "Ep")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = text(60), text(300)
    near = base.split()
    near[150] = "changed"
    return [
        None,
        "",
        "   ",
        "one",
        "Two words",
        base,
        base,
        " ".join(near),
        text(40) + "\n" + passage + "  " + text(30),
        passage + "\r\n" + text(50),
        text(20) + " " + "again " * 80,
        text(5000),
    ]


@pytest.fixture(scope="module")
def documents(spark):
    # columns named like the operators' own ones must not disturb them
    rows = [(i, t, None, "s", len(t) if t else None, "x", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_passages(documents, empty):
    words = {i: (t or "").encode().split() for i, t in enumerate(made_up_texts())}
    window = repeats.WINDOW
    starts = Counter(tuple(w[s : s + window]) for w in words.values() for s in range(len(w) - window + 1))
    found = by_id(repeats.repeat_report(documents))
    cut = by_id(repeats.remove_repeats(documents))
    for i, w in words.items():
        gone = [False] * len(w)
        for s in range(len(w) - window + 1):
            if starts[tuple(w[s : s + window])] > 1:
                gone[s : s + window] = [True] * window
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        assert found[i][1:] == (len(w), sum(gone), hashlib.sha256(kept).hexdigest())
        assert (cut[i]["text"] or "").encode().split() == kept.split()
    assert cut[0]["text"] is None and sum(r["n_removed"] for r in found.values()) > 600
    assert repeats.repeat_report(empty).count() == repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("n,percent", [(4, 85), (5, 80)])
def test_near_duplicate_groups(documents, empty, n, percent):
    sets = {}
    for i, t in enumerate(made_up_texts()):
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + n]) for k in range(max(len(w) - n + 1, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(jaccard.near_duplicate_groups(documents, n, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert group[7] == 5
    assert jaccard.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("ngrams", [300, 3_000, 4_000_000])
def test_large_groups_lose_no_link(spark, monkeypatch, ngrams):
    monkeypatch.setattr(jaccard, "BLOCK_NGRAMS", ngrams)
    rng = random.Random(3)
    base = [f"w{k}" for k in range(120)]
    texts = []
    for k in range(30):  # near copies of one text
        copy = list(base)
        copy[rng.randrange(120)] = f"x{k}"
        texts.append(copy)
    for k in range(0, 60, 5):  # each similar to the next, the last ones not to the first
        texts.append(base[k:] + [f"y{j}" for j in range(k)])
    texts += [base[:60] + [f"z{k}{j}" for j in range(60)] for k in range(5)]
    sets = [{tuple(t[i : i + 4]) for i in range(len(t) - 3)} for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = by_id(jaccard.near_duplicate_groups(documents, 4, 85))
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert group[41] == 0 and len(set(group)) == 6


def test_stages_keep_one_of_repeated_rows(spark, tmp_path):
    texts = made_up_texts()
    near, other, tested = texts[7], texts[11], texts[8]
    rows = [(1, texts[5]), (1, texts[5]), (2, near), (None, near), (None, other), (None, other), (None, tested), (3, tested + " x")]
    rows += [(4, ""), (4, ""), (None, None), (None, None)]
    documents = spark.createDataFrame([(i, t, None, "s", len(t or ""), "x", 1) for i, t in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    found = Counter((r["doc_id"], r["text"]) for r in kept.collect())
    assert found == Counter([(1, texts[5]), (None, other), (3, tested + " x"), (4, ""), (None, None), (None, None)])
    assert kept.columns == documents.columns
    cut = by_id(corpus_pipeline.cut_repeats(spark, kept, ""))
    assert cut[1]["text"] == texts[5]
    spark.createDataFrame([(1, tested)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_contaminated(spark, documents, str(tmp_path))
    assert Counter((r["doc_id"], r["text"]) for r in clean.collect()) == Counter(r for r in rows if tested not in (r[1] or ""))


def test_signature_trees_lose_no_link():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**62, 200)
    sets = [np.unique(np.r_[base[k % 7 :], rng.integers(0, 2**62, k % 50)]) for k in range(150)]
    sets.sort(key=len)
    bits = np.zeros((150, jaccard.BITS), bool)
    for i, s in enumerate(sets):
        bits[i, s % jaccard.BITS] = True
    size = np.array([len(s) for s in sets])
    links = jaccard.candidate_links(size, np.packbits(bits, axis=1).view(np.uint64), 85)
    parent = np.arange(150)
    for a, b in links:
        parent[parent == parent[a]] = parent[b]
    for i in range(150):
        for j in range(i):
            if jaccard.similar(len(np.intersect1d(sets[i], sets[j])), size[i], size[j], 85):
                assert parent[i] == parent[j]


def test_fingerprints(documents, empty):
    texts = [t or "" for t in made_up_texts()]
    found = by_id(fingerprints.fingerprint_documents(documents))
    for i, t in enumerate(texts):
        quarter, after = len(t) // 4, texts[(i + 1) % len(texts)]
        edited = t[: len(t) - quarter] + after[:quarter]
        assert found[i]["n_chars"] == len(t)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert found[5]["fingerprint"] == found[6]["fingerprint"] and found[5]["near_next"] == 1
    assert found[11]["near_edited"] > 0.5 > found[10]["near_next"]
    assert fingerprints.fingerprint_documents(empty).count() == 0


ODD_PARTS = ["a", "B", "the", " ", "   ", "é", "日", "𝒳", "ing", "\t", "<|endoftext|>", "<s>", "\x00", "\x85", "'s", "12", "ß", "==", "\n", "Σ", "▁", "aaa"]


def odd_texts():
    rng = random.Random(8)
    mixed = ["".join(rng.choice(ODD_PARTS) for _ in range(rng.randrange(40))) for _ in range(3000)]
    return [*mixed, None, "", " " * 999, "a" * 3000, "日本" * 900]


def test_token_counts_equal_the_library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = [len(ids) for ids in library.encode([t or "" for t in odd_texts()])]
    assert tokens.PieceCounter(path).count(pa.array(odd_texts())).tolist() == expected


def test_token_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    encoder = packing.WordIds(path)
    ids, first = encoder.encode(pa.array(odd_texts()))
    expected = encoder.library.encode_batch([t or "" for t in odd_texts()], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [e.ids for e in expected]


def test_word_ids_of_blank_edges():
    encoder = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    for texts in ([""], [None], ["a b"], ["a b", " a b"], [" "], ["b a "]):
        expected = encoder.library.encode_batch([t or "" for t in texts], add_special_tokens=False)
        for _ in range(2):  # the second time from memory
            ids, first = encoder.encode(pa.array(texts, pa.string()))
            assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [e.ids for e in expected]


def test_packing(documents, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    rows = packing.pack_documents(documents, path, 256).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert {r["doc_id"] for r in rows} == set(range(12))
    assert packing.pack_documents(empty, path).count() == 0
    lengths = np.random.default_rng(2).integers(1, 2049, 4000)
    bins, _ = packing.pack(lengths, 2048)
    assert bins.max() + 1 <= 1.02 * lengths.sum() / 2048


def test_pages_that_a_form_wraps_and_formulas():
    text = "Some longer text of the page, where <math><mi>x</mi>=5</math> holds and goes on."
    box = '<form><input><label>Your mail address</label></form>'
    page = f"<body><form action='/'><div><p>{text}<table><tr><th>Name<th>Age<tr><td>Ann<td>7</table></div></form>"
    assert html.main_text(page) == "Some longer text of the page, where x=5 holds and goes on.\nName\nAge\nAnn\n7"
    assert html.main_text(f"<body><div><p>{text * 3}</p>{box}</div>").count("mail") == 0


def test_time_grows_with_the_page():
    def seconds(n):
        began = time.process_time()
        html.main_text("<div><b>some text" * n + "</i>" * n)
        return time.process_time() - began

    assert seconds(16_000) < 12 * max(seconds(4_000), 0.02)


def test_main_text_of_a_table(spark):
    # made-up pages, one repeated, with a column named like a result
    rows = [(1, "u", "<p>A &amp; B", "x"), (1, "u", "<p>A &amp; B", "x"), (2, None, None, None), (None, "v", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(map(tuple, html.extract_main_text(pages).collect()), key=str)
    assert found == [(1, "u", "A & B", 5), (1, "u", "A & B", 5), (2, None, "", 0), (None, "v", "", 0)]
    assert html.extract_main_text(pages.where("false")).count() == 0


def test_contamination(spark, documents, empty):
    source = made_up_texts()[8].split()
    items = [(1, " ".join(source[5:25])), (2, "ONE!"), (3, None), (4, "..."), (None, "Two words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(contamination.contamination_report(documents, benchmark))
    assert found[8]["n_hit"] == 20 and found[8]["n_items"] == 1 and found[8]["contaminated"]
    assert found[3]["n_hit"] == 1 and found[3]["items_sha256"] == hashlib.sha256(b"2").hexdigest()
    assert found[0]["n_words"] == found[2]["n_words"] == 0 and not found[5]["contaminated"]
    assert contamination.contamination_report(empty, benchmark).count() == 0
    assert contamination.contamination_report(documents, benchmark.where("false")).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("broadcast", [contamination.BROADCAST_PHRASES, 0])
def test_phrase_matches_equal_a_search_of_every_place(spark, monkeypatch, broadcast):
    monkeypatch.setattr(contamination, "BROADCAST_PHRASES", broadcast)
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcde", [9, 5, 3, 1, 1], k=rng.randrange(40))) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, texts[1]), (70, None)]
    tests = [(i, " ".join(rng.choices("abcdef", k=rng.randrange(1, 7)))) for i in range(40)] + [(50, "a a a a")]
    sizes = {i: len(t.split()) for i, t in rows if t}
    hit, items = {i: set() for i, _ in rows}, {i: set() for i, _ in rows}
    for i, t in rows:
        words = (t or "").split()
        for item, test in tests:
            run = test.split()
            for k in range(max(len(run) - 3, 1)):
                phrase = run[k : k + 4]
                for at in range(len(words) - len(phrase) + 1):
                    if words[at : at + len(phrase)] == phrase:
                        hit[i].update(range(at, at + len(phrase)))
                        items[i].add(item)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = contamination.contamination_report(documents, spark.createDataFrame(tests, "item_id long, text string"), length=4).collect()
    assert len(found) == len(rows)
    for r in found:
        i = r["doc_id"]
        assert (r["n_words"], r["n_hit"], r["n_items"]) == (sizes.get(i, 0), len(hit[i]), len(items[i]))
        assert r["items_sha256"] == hashlib.sha256(",".join(sorted(map(str, items[i]))).encode()).hexdigest()


def test_proximity_matches(spark):
    documents = spark.createDataFrame([(1, "x the quick very brown fox y")], "doc_id long, text string")
    sought = spark.createDataFrame([(1, ["quick", "brown", "fox"])], "item_id long, phrase array<string>")
    assert contamination.matches(documents, sought).count() == 0
    assert [r["exact"] for r in contamination.matches(documents, sought, slack=1).collect()] == [False]


def test_warc_round_trip(spark, monkeypatch, tmp_path):
    page = "<p>" + "äb\r\n" * 400
    pages = [(1, "http://a.example/", page), (5, None, page), (3, "u", page), (2, "u", "short"), (4, "u", "short"), (6, "u", None), (7, "u", "x\r" * 900 + "\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = warc.payload_chunks(table, chunk_bytes=7).where("page_id = 7").orderBy("chunk").collect()
    assert b"".join(r["data"] for r in chunks).decode() == pages[-1][2]
    assert chunks[-1]["sha1"] == hashlib.sha1(pages[-1][2].encode()).hexdigest()
    warc.write_warc(table, str(tmp_path / "w"), "2024-01-01T00:00:00Z")
    found = {r[0]: r[1:] for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    for i, _, text in pages:
        data = (text or "").encode()
        kind = ("revisit", 5) if i in (1, 3) else ("response", None)
        assert found[i] == (len(data), hashlib.sha1(data).hexdigest(), *kind)


def test_main_text():
    page = (
        '<body><nav><a href="/">Home</a></nav><div class="content"><h1>A &amp; B</h1><p>Some <b>long</b>er\n text of the page, '
        "which goes on for a while.<p>Short.<div class='comments'><p>Reader!</p></div></div><script>x()</script><footer>F</footer>"
    )
    assert html.main_text(page) == "A & B\nSome longer text of the page, which goes on for a while.\nShort."
    assert [html.main_text(t) for t in (None, "", "<script>x</script>", "plain")] == ["", "", "", "plain"]


def test_main_text_without_the_end_of_the_head():
    head = "<html><head><title>T</title><script>x()</script><noscript><img></noscript><template><p>no</p></template>"
    for start in ("<body><p>", "<p>", "<b>", ""):
        assert html.main_text(head + start + "Some text.") == "Some text."


def test_main_text_keeps_parts_whose_names_only_sound_like_others():
    long = "The text of this part goes on for quite a while, as that of an article does."
    part = (
        f'<h2 id="related-work">Related work</h2><p>{long}</p><section id="search-methods"><h2>Search</h2><p>{long}</p></section>'
        f'<p class="notice-period">{long}</p>'
    )
    other = '<div class="comment-list"><p>First!</p></div><div class="ad">Buy</div><ul class="share"><li>Send</li></ul>'
    text = f"Related work\n{long}\nSearch\n{long}\n{long}"
    assert html.main_text(f"<body><div>{part}{other}</div>") == text
    assert html.main_text(f"<body><div class='site-header widget'><div>{part}{other}</div></div>") == text
    page = f'<article><header class="entry-header"><h1>Title</h1></header>{part}{other}</article>'
    assert html.main_text(f"<body>{page}") == f"Title\n{text}"
    links = "".join(f'<li><a href="/{i}">Post {i}</a></li>' for i in range(9))
    assert html.main_text(f'<body><div>{part}<div class="related-posts"><ul>{links}</ul></div></div>') == text


def test_toxicity_learns_and_forgives_typing(spark, data_dir):
    trie = toxicity.Trie({"stupid": 5.0, "lowei*": 4.0})
    assert trie.weight("stupid") == 5 and trie.weight("loweiens") == 4 and 0 < trie.weight("stuppid") < 5
    assert trie.weight("stoopid") == trie.weight("cupid") == 0
    model = toxicity.ToxicityModel({"stupid": 5.0}, toxicity.DEFAULT_WEIGHTS)
    abuse, quote, clean, nothing = model.scores(pa.array(["you stupid stupid man", 'he said "stupid" then', "a fine day", None]))
    assert abuse > 0.5 > quote > clean == nothing
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = toxicity.document_toxicity(spark, root).join(labels, "doc_id").where("held_out").toPandas()
    right = (scored["predicted"] == scored["toxic"]).mean()
    assert right > 0.97 and scored[scored["toxic"] == 1]["predicted"].mean() > 0.85


def test_toxic_terms_are_found_with_any_one_edit(spark):
    # misspellings made up for the test
    trie = toxicity.Trie(dict.fromkeys(toxicity.INSULTS, 5.0) | {"closer": 0.0})
    letters = "aeknz"
    for term in (t for t in toxicity.INSULTS if len(t) > toxicity.FUZZY_LENGTH):
        for i in range(len(term) + 1):
            edited = {term[:i] + x + term[i + k :] for x in letters for k in (0, 1)} | {term[:i] + term[i + 1 :]}
            assert all(trie.weight(word) > 0 for word in edited)
    assert all(trie.weight(word) > 0 for word in ("ediot", "morom")) and trie.weight("closer") == 0
    # a beginning covers the learned word, whose misspellings count all the same; "krobbler" is an ordinary word
    rows = [("you grobbler there", 1), ("you grobblest there", 1)] * 20 + [("a krobbler on the hill", 0), ("a fine day", 0)] * 40
    learned = toxicity.Trie(toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int")))
    assert learned.weight("grobblers") > 0 and learned.weight("zrobbler") > 0 and learned.weight("grobblezt") > 0
    assert learned.weight("krobbler") == learned.weight("witch") == 0


def test_licenses(documents):
    model = licenses.train(["the sun shone on the river all day"] * 50)
    assert model.classify("foo. Released under the MIT License.")[0] == "mit"
    assert model.classify("Licensed under CC BY-NC 4.0.")[0] == "cc-by-nc"
    assert model.classify("He lost his driving license.")[0] == licenses.UNKNOWN
    assert licenses.scan(documents, model).where("n_paragraphs > 0").count() == 0


def test_license_families_that_share_words(spark):
    free = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
    texts = {
        f"This library {free} Lesser General Public License as published by the Free Software Foundation": "lgpl",
        f"This program {free} Affero General Public License as published by the Free Software Foundation": "agpl",
        f"This program {free} General Public License as published by the Free Software Foundation": "gpl",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
        "Copyright 2019 The Authors. All rights reserved.\n\nLicensed under the BSD 3-Clause License": "bsd",
        "Copyright 2019. All rights reserved.": "proprietary",
        "This code is not licensed under the MIT License": licenses.UNKNOWN,
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.scan(table, licenses.fit(table.unionAll(spark.createDataFrame([(9, "The sun shone.")], table.schema)))))
    assert {i: r["licenses"] for i, r in found.items()} == dict(enumerate(texts.values()))
    assert licenses.scan(table.where("false"), licenses.fit(table.where("false"))).count() == 0


def test_licenses_in_wrapped_headers(spark):
    gpl = """
 * Copyright (C) 2020 A. Body
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    apache = """
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
"""
    mit = """
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
    texts = {gpl: "gpl", apache: "apache", mit: "mit", "Distributed under the GPL v2": "gpl", "Available under CC BY 4.0": "cc-by"}
    texts |= {"The public sat by the river.": "", "He lost his driving license.": licenses.UNKNOWN}
    model = licenses.train(["the sun shone on the river all day"] * 50)
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    assert {i: r["licenses"] for i, r in by_id(found).items()} == dict(enumerate(texts.values()))


def test_no_statement_lacks_a_telling_word():
    for statement in (s for texts in licenses.STATEMENTS.values() for s in texts):
        pairs = licenses._pairs(statement)
        without = [p for p in pairs if not licenses.re.search(licenses.TELLING, p)]
        assert len(without) < licenses.CONFIRMED * len(pairs)


def test_unrelated_texts_of_a_large_group_are_taken_apart(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 10)
    # made-up n-gram fingerprints: all sets share a passage, sets 0 and 1 differ in a tenth of theirs
    random = np.random.default_rng(5)
    sets = [random.integers(0, 2**64, 1000, dtype=np.uint64) for _ in range(40)]
    for s in sets[1:]:
        s[:10] = sets[0][:10]
    sets[1][:950] = sets[0][:950]
    rows = [(7, node, len(s), np.sort(s).tobytes()) for node, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "root long, node long, size long, members binary")
    apart = jaccard._taken_apart(table, 85).select("root", "node").collect()
    assert sorted(map(tuple, apart)) == [(0, 0), (0, 1)]


def test_similar_sets_have_a_signature_in_common():
    random = np.random.default_rng(6)
    for percent in (50, 80, 85, 95):
        for size in np.exp(random.uniform(0, 8, 300)).astype(int):
            a = random.integers(0, 2**64, size, dtype=np.uint64)
            lacking = int(random.integers(0, size * (100 - percent) // 100 + 1))
            added = size * (100 - percent) // percent - lacking * 100 // percent
            b = np.concatenate([a[lacking:], random.integers(0, 2**64, max(added, 0), dtype=np.uint64)])
            if jaccard.similar(size - lacking, len(a), len(b), percent):
                found = [jaccard.signatures(np.sort(s), percent) for s in (a, b)]
                assert len(np.intersect1d(*found))


def test_texts_that_are_not_wanted_are_left_out_before_the_join(spark):
    texts = spark.range(50_000).selectExpr("xxhash64(id) AS row", "CAST(id AS STRING) AS text")
    wanted = texts.where("text % 100 = 0").select("row")
    kept = {r.text for r in jaccard._likely(texts, wanted).collect()}
    assert kept >= {str(i) for i in range(0, 50_000, 100)}
    assert len(kept) < 600
