"""Toxicity of documents, by lexicon terms, their misspellings and their context.

The lexicon is learned from labelled documents: words, and beginnings of words,
that toxic documents hold far more often than others, besides a few common
insults. It is stored as a trie. A word is looked up by running its Levenshtein
automaton over the trie, so a term is found with an edit, too, unless the word
is an ordinary one that only looks alike. Every hit is
then weighed by the words around it: less inside quotation marks or after a
verb of reporting, more beside other hits or a direct address. A logistic
regression turns a document's weights into a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import distinct
from blotter.session import materialize
from blotter.sources.tables import read_table

#: Labelled documents used for fitting, at most; a random choice by hashed id.
FIT_DOCUMENTS = 20_000
#: Toxic documents with a term, at least and as a share of all, so that a group of
#: near copies makes no terms; and how much likelier toxic ones have it.
MIN_SUPPORT = 5
MIN_SHARE = 0.02
MIN_LOG_ODDS = 2.0
#: Lengths of word beginnings that may become terms.
BEGINNINGS = range(4, 9)
#: Terms from this length on are also found with one edit.
FUZZY_LENGTH = 5
#: Words on either side of a hit that form its context.
WINDOW = 6
#: Common English insults, known without any labels.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile loser moron "
    "pathetic scum stupid trash worthless"
).split()
#: Ordinary English words one edit from an insult; the labelled documents tell more of them.
LOOKALIKES = (
    "apathetic batch birch boron botch brash bustard butch closer cretan crash crown ditch hitch idiom laser loner "
    "looser loses lover lower pitch poser thrash witch"
).split()
REPORTING = frozenset("said says say wrote writes called calls quoted quote quotes reported allegedly word words term".split())
ADDRESS = frozenset("you your youre you're u ur yourself".split())

_SIGNS = b".,;:!?()[]{}|/\\<>=+_~`^&%#-"
_SEPARATORS = bytes.maketrans(_SIGNS, b" " * len(_SIGNS))


class Trie:
    """Terms with weights; a term ending in ``*`` stands for all words beginning so.

    A term of weight 0 is an ordinary word, never taken for another term's misspelling.
    """

    def __init__(self, terms: dict[str, float]):
        self.next: list[dict[str, int]] = [{}]
        self.word: dict[int, float] = {}
        self.beginning: dict[int, float] = {}
        self.long: dict[int, float] = {}
        self.heads, self.tails = set(), set()
        self.ordinary = {term for term, weight in terms.items() if not weight}
        for term, weight in terms.items():
            if not weight:
                continue
            letters, node = term.rstrip("*"), 0
            for letter in letters:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                node = self.next[node][letter]
            (self.beginning if term.endswith("*") else self.word)[node] = weight
            if not term.endswith("*") and len(letters) >= FUZZY_LENGTH:
                self.long[node] = weight
                self.heads.add(letters[: len(letters) // 2])
                self.tails.add(letters[len(letters) // 2 :])
        self.halves = sorted({len(half) for half in self.heads | self.tails})

    def exact(self, word: str) -> float:
        """The largest weight among the terms that the word is or begins with."""
        node, best = 0, 0.0
        for letter in word:
            node = self.next[node].get(letter, -1)
            if node < 0:
                return best
            best = max(best, self.beginning.get(node, 0.0))
        return max(best, self.word.get(node, 0.0))

    def within_one_edit(self, word: str) -> float:
        """The largest weight of a whole-word term at edit distance 0 or 1.

        Short terms count only for words with other signs than letters in them.

        A state of the word's Levenshtein automaton is a position in the word and
        the edits made so far; its states and the trie's nodes advance together.
        """
        n, best = len(word), 0.0
        terms = self.long if word.isalpha() else self.word
        todo, seen = [(0, 0, 0)], set()
        while todo:
            state = todo.pop()
            if state in seen:
                continue
            seen.add(state)
            node, at, edits = state
            if at + (1 - edits) >= n and node in terms:
                best = max(best, terms[node])
            for letter, child in self.next[node].items():
                if at < n and word[at] == letter:
                    todo.append((child, at + 1, edits))
                elif at < n and not edits:
                    todo.append((child, at + 1, 1))  # another letter
                if not edits:
                    todo.append((child, at, 1))  # a letter of the term left out
            if not edits and at < n:
                todo.append((node, at + 1, 1))  # a letter too many
        return best

    def weight(self, word: str) -> float:
        """The word's weight; a misspelled term counts somewhat less than the term."""
        if found := self.exact(word):
            return found
        if len(word) < FUZZY_LENGTH or word in self.ordinary:
            return 0.0
        # one edit leaves the first half of a term or its second half as it is
        if not word.isalpha() or any(word[:n] in self.heads or word[-n:] in self.tails for n in self.halves):
            return 0.7 * self.within_one_edit(word)
        return 0.0


def words_of(texts: pa.Array) -> pa.ListArray:
    """Lower-case words; each double quotation mark is an entry of its own."""
    out = []
    for text in texts.to_pylist():
        text = (text or "").lower()
        for mark in '"“”„«»':
            if mark in text:
                text = text.replace(mark, ' " ')
        out.append(text.encode("utf-8", "replace").translate(_SEPARATORS))
    return pc.ascii_split_whitespace(pa.array(out, pa.binary()).cast(pa.string()))


def features(texts: pa.Array, trie: Trie, known: dict[str, float]) -> np.ndarray:
    """Per text: summed, largest and relative weight of its hits in context, and hits."""
    words, which, offsets = distinct(words_of(texts))
    weight = np.zeros(len(words) + 1)
    for i, word in enumerate(words):
        found = known.get(word)
        if found is None:
            if len(known) > 300_000:
                known.clear()
            found = known[word] = trie.weight(word.strip("*@$'"))
        weight[i] = found
    kind = np.array([(w == '"') + 2 * (w in REPORTING) + 4 * (w in ADDRESS) for w in words] or [0], np.int8)
    hit = np.flatnonzero(weight[which] > 0)
    row = np.searchsorted(offsets, hit, side="right") - 1
    out = np.zeros((len(texts), 4))
    if len(hit):
        kinds = kind[which]
        marks = np.concatenate([[0], np.cumsum(kinds == 1)])
        quoted = ((marks[hit] - marks[offsets[row]]) % 2 == 1) & (marks[offsets[row + 1]] > marks[hit])
        start, end = np.maximum(hit - WINDOW, offsets[row]), np.minimum(hit + WINDOW + 1, offsets[row + 1])

        def around(flags: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(flags)])
            return total[end] - total[start]

        others = around(weight[which] > 0) - 1
        factor = np.where(quoted | (around(kinds == 2) > 0) & (others == 0), 0.3, 1.0)
        factor *= 1 + 0.2 * np.minimum(others + around(kinds == 4), 3)
        strength = weight[which[hit]] * factor
        np.add.at(out[:, 0], row, strength)
        np.maximum.at(out[:, 1], row, strength)
        np.add.at(out[:, 3], row, 1)
    out[:, 2] = out[:, 0] / np.sqrt(np.diff(offsets) + 20)
    out[:, 0], out[:, 3] = np.log1p(out[:, 0]), np.log1p(out[:, 3])
    return out


def learn_terms(labelled: DataFrame) -> dict[str, float]:
    """Terms of toxic documents with their log-odds as weights, from rows of text and toxic.

    Ordinary words that look like a misspelled term are added with a weight of 0.
    """

    def counted(rows: DataFrame, wanted: frozenset[str] | None = None) -> DataFrame:
        """In how many of the texts each term occurs (of the wanted terms, if given)."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter[str] = Counter()
            for batch in batches:
                for words in words_of(batch.column(0)).to_pylist():
                    words = {w.strip("*@$'") for w in words}
                    terms = words | {w[:k] + "*" for k in BEGINNINGS for w in words if len(w) > k}
                    counts.update(terms if wanted is None else terms & wanted)
            counts.pop("", None)
            yield pa.record_batch([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], names=["term", "n"])

        return rows.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))

    totals = {row["toxic"]: row["n"] for row in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    # only terms of several toxic documents matter; the clean ones are searched for those alone
    support = max(MIN_SUPPORT, MIN_SHARE * totals.get(1, 0))
    toxic = {r["term"]: r["n"] for r in counted(labelled.where("toxic = 1")).where(F.col("n") >= support).collect()}
    clean = {r["term"]: r["n"] for r in counted(labelled.where("toxic = 0"), frozenset(toxic)).collect()}

    def log_odds(in_toxic: int, in_clean: int) -> float:
        return log((in_toxic + 0.5) / (totals.get(1, 0) + 1)) - log((in_clean + 0.5) / (totals.get(0, 0) + 1))

    odds = {term: log_odds(n, clean.get(term, 0)) for term, n in toxic.items()}
    best = sorted((t for t in odds if odds[t] >= MIN_LOG_ODDS), key=lambda t: (-odds[t] * sqrt(toxic[t]), t))
    found = {t: (odds[t], toxic[t]) for t in best}
    kept: dict[str, float] = {}
    spelled: dict[str, float] = {}  # covered by a beginning, but needed whole to find their misspellings
    for term, (weight, support) in found.items():
        letters = term.rstrip("*")
        # as specific as possible: a beginning gives way to a longer term that
        # nearly all of its documents hold, and covers the terms that do not
        longer = any(
            other != term and other.startswith(letters) and n >= 0.9 * support for other, (_, n) in found.items()
        )
        covered = any(
            (b := found.get(letters[:k] + "*")) and b[0] >= weight - 0.5 and b[1] > support / 0.9
            for k in BEGINNINGS
            if k < len(letters)
        )
        if not covered and not (term.endswith("*") and longer):
            kept[term] = weight
        elif not term.endswith("*") and len(term) >= FUZZY_LENGTH:
            spelled[term] = weight
    strongest = max(kept.values(), default=5.0)
    terms = spelled | kept | {w: max(kept.get(w, 0.0), strongest) for w in INSULTS}
    trie = Trie(terms)

    def count_alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, int]] = Counter()
        alike: dict[str, bool] = {}
        for batch in batches:
            for words, label in zip(words_of(batch.column(0)).to_pylist(), batch.column(1).to_pylist()):
                for word in {w.strip("*@$'") for w in words}:
                    if word not in alike:
                        alike[word] = trie.weight(word) > 0 and not trie.exact(word)
                    if alike[word]:
                        counts[word, label] += 1
        rows = [(word, n * (label == 1), n * (label == 0)) for (word, label), n in counts.items()]
        columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))]
        yield pa.record_batch(columns, names=["word", "toxic", "clean"])

    alike = labelled.select("text", "toxic").mapInArrow(count_alike, "word string, toxic long, clean long")
    alike = alike.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect()
    ordinary = {r["word"] for r in alike if r["clean"] and log_odds(r["toxic"], r["clean"]) < MIN_LOG_ODDS}
    return terms | dict.fromkeys((ordinary | set(LOOKALIKES)) - set(terms), 0.0)


def _regression(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression (last: intercept), by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (p - y) + ridge @ weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


class ToxicityModel:
    """A lexicon trie and the regression over a document's hits."""

    def __init__(self, terms: dict[str, float], weights: np.ndarray):
        self.terms, self.weights = terms, weights
        self.trie, self.known = Trie(terms), {}

    def __reduce__(self):
        return ToxicityModel, (self.terms, self.weights)

    def scores(self, texts: pa.Array) -> np.ndarray:
        x = features(texts, self.trie, self.known)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


#: Used where labels are missing or of one kind only.
DEFAULT_WEIGHTS = np.array([1.0, 0.5, 1.0, 0.5, -5.0])


def fit(documents: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Learn lexicon and regression from at most ``fit_documents`` labelled documents.

    Rows without a text or a toxic label of 0 or 1 teach nothing. Three fifths of
    the documents give the terms and the others, which the terms have not seen,
    the regression. Without labels of both kinds, the common insults remain.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit(7))
    chosen = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").orderBy(order, "doc_id").limit(fit_documents)
    sample = materialize(
        documents.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(F.broadcast(chosen), "doc_id")  # bounded by fit_documents
        .select("text", F.col("toxic").cast("int").alias("toxic"), (F.pmod(order, F.lit(5)) < 3).alias("for_terms"))
        .dropDuplicates(["text"]),
        "labelled-documents",
    )
    terms = learn_terms(sample.where("for_terms"))
    trie = Trie(terms)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                x = features(part.column(0), trie, known)
                yield pa.record_batch([*(pa.array(c) for c in x.T), part.column(1)], names=[*"abcd", "toxic"])

    schema = "a double, b double, c double, d double, toxic int"
    rows = sample.where("NOT for_terms").select("text", "toxic").mapInArrow(describe, schema).toPandas()
    y = rows["toxic"].to_numpy(float)
    if len(set(y)) < 2:
        return ToxicityModel(terms, DEFAULT_WEIGHTS)
    return ToxicityModel(terms, _regression(rows[[*"abcd"]].to_numpy(float), y))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and the ``score`` (0 to 1) of every document's whole text; NULL counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.record_batch([part.column(0), pa.array(shared.value.scores(part.column(1)))], names=["doc_id", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(judge, f"doc_id {id_type}, score double")


def held_out(doc_id="doc_id"):
    """Whether a document is kept from fitting: a fifth of all, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels not held out.

    Columns: doc_id, held_out, score, predicted (1 from a score of 0.5).
    """
    documents = read_table(spark, root, "documents")
    model = fit(documents, read_table(spark, root, "labels").where(~held_out()))
    return score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def keep_clean(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents scoring below ``threshold``, with all their columns; NULL texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield part.filter(pa.array(shared.value.scores(part.column(place)) < threshold))

    return documents.mapInArrow(keep, documents.schema)
