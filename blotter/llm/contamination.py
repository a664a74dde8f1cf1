"""Benchmark texts found inside training documents, through the places of rare words.

The tests' phrases are runs of 13 words. Counting their words over all documents
tells each phrase's rarest word; only the places of those are looked at. A place
moved back by the rarest word's offset is where the phrase would start, and
comparing the words there gives exact matches, or proximity matches, where the same words stand near.

Everything runs as DataFrame functions. The phrases grow with the benchmark, not
with the documents; Spark broadcasts them while they are small and otherwise joins
by shuffling.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import materialize
from blotter.sources.tables import read_table

#: Words in a phrase; a shorter test text is one phrase.
PHRASE = 13
#: A document is contaminated from this share of hit words: one in 20.
ONE_IN = 20
#: Phrases up to this number (a few dozen MB) are sent to all executors; more are joined by a shuffle.
BROADCAST_PHRASES = 100_000
#: What separates words: ASCII signs, white space and controls.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """A text's words. The first and the last entry are empty where separators stand there."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS)


def _word_count(words: Column) -> Column:
    size = F.size(words)
    first = F.when(F.element_at(words, 1) == "", 1).otherwise(0)
    last = F.when((F.element_at(words, -1) == "") & (size > 1), 1).otherwise(0)
    return (size - first - last).cast("long")


def _plain(text: Column) -> Column:
    """Lower case in A-Z only; for a text of ASCII alone, the faster general function does that."""
    mapped = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(mapped)


def phrases(benchmark: DataFrame, length: int = PHRASE) -> DataFrame:
    """All runs of ``length`` words of the test texts: item_id and phrase, an array of lower-case words."""
    words = F.filter(_words(_plain(F.col("text"))), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (
        benchmark.select("item_id", words.alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("phrase"))
        .distinct()
    )


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")


def matches(documents: DataFrame, sought: DataFrame, slack: int = 0) -> DataFrame:
    """Where phrases occur: row, start, length, phrase and exact.

    ``row`` numbers each distinct (doc_id, text) and ``start`` its words. With
    ``slack``, also places where all words of a phrase stand, in any order, at most
    so many words beyond the phrase's length on either side (``exact`` is false).
    """
    texts = _keyed(documents).select("row", _words(_plain(F.col("text"))).alias("words"))
    distinct = sought.select("phrase").distinct()
    placed = materialize(distinct.select("phrase", F.posexplode("phrase").alias("offset", "word")), "phrase-words")
    few = placed.select("phrase").distinct().count() <= BROADCAST_PHRASES
    words = texts.select(F.explode_outer("words").alias("word"))
    if few:  # else all words are counted, aggregated in each task before the shuffle
        words = words.join(F.broadcast(placed.select("word").distinct()), "word")
    frequency = words.groupBy("word").agg(F.count("*").alias("n"))
    rarest = (
        placed.join(frequency, "word")
        .groupBy("phrase")
        .agg(F.min(F.struct("n", "word", "offset")).alias("r"), F.count("*").alias("present"))
        .where(F.col("present") == F.size("phrase"))  # a word that no document has rules a phrase out
        .select("phrase", F.col("r.word").alias("word"), F.col("r.offset").alias("offset"))
    )
    rarest = materialize(rarest, "rarest-words")
    start = F.col("place") - F.col("offset") + 1
    length = F.size("phrase")

    def stretch(extra: int) -> Column:
        begin = F.greatest(start - extra, F.lit(1))
        return F.slice("words", begin, start + length + extra - begin)

    exact = stretch(0) == F.col("phrase")
    near = exact if not slack else exact | (F.size(F.array_except("phrase", stretch(slack))) == 0)
    if few:
        postings = texts.select("row", "words", F.posexplode_outer("words").alias("place", "word"))
        postings = postings.join(F.broadcast(rarest), "word")
    else:  # only places are shuffled by word; the texts join where a phrase may start
        postings = texts.select("row", F.posexplode_outer("words").alias("place", "word"))
        postings = postings.join(rarest, "word").join(texts, "row")
    return (
        postings.where((start >= 1) & near)
        .select("row", start.alias("start"), length.alias("length"), "phrase", exact.alias("exact"))
    )


def _report(documents: DataFrame, benchmark: DataFrame, length: int) -> DataFrame:
    """The columns of :func:`contamination_report` after ``row``, a number per distinct (doc_id, text)."""
    sought = materialize(phrases(benchmark, length), "phrases")
    found = materialize(matches(documents, sought).select("row", "start", "length", "phrase"), "matches")
    # overlapping matches count a word once: each adds what lies beyond those before it
    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    hit = (
        found.groupBy("row", "start")
        .agg(F.max("length").alias("length"))
        .withColumn("new", F.greatest(end - F.greatest(F.coalesce(F.max(end).over(before), F.lit(0)), "start"), F.lit(0)))
        .groupBy("row")
        .agg(F.sum("new").alias("n_hit"))
    )
    items = (
        found.select("row", "phrase")
        .distinct()
        .join(sought, "phrase")
        .select("row", F.col("item_id").cast("string").alias("item"))
        .distinct()
        .groupBy("row")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return (
        _keyed(documents)
        .select("row", "doc_id", _word_count(_words(F.col("text"))).alias("n_words"))
        .join(hit.join(items, "row", "left"), "row", "left")
        .select(
            "row",
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.size(listed).cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", listed).cast("binary"), 256).alias("items_sha256"),
            ((n_hit > 0) & (ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame, length: int = PHRASE) -> DataFrame:
    """Per document: its words, those inside any phrase of a test text, and whose.

    Needs doc_id and text, and item_id and text. Returns doc_id, n_words, n_hit,
    n_items, items_sha256 (of the item ids, sorted as text and joined by commas)
    and contaminated: at least one word in ONE_IN is hit. NULL texts have no
    words; a NULL item id counts as no item. Repeated rows get a row each.
    """
    return _report(documents, benchmark, length).drop("row")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, length: int = PHRASE) -> DataFrame:
    """The documents that aren't contaminated, with all their columns; an id may be NULL or repeated."""
    found = _report(documents, benchmark, length).where("contaminated").select("row").distinct()
    return documents.join(found, F.xxhash64("doc_id", "text") == found["row"], "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is text of the benchmark, and whether it is too much.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.
    """
    return contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
