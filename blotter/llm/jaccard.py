"""Groups of near-duplicate texts: an exact Jaccard join of word n-gram sets, by signature trees.

1. Equal sets are one node from the start.
2. Sets that are similar enough share some of their first n-grams, the smallest by
   fingerprint. Sets whose first n-grams hardly occur elsewhere are done with. For
   each n-gram that is left the sets that hold it form a signature tree:
   its nodes hold the OR of their sets' token bitmaps and their range of sizes. A
   traversal of pairs of tree nodes leaves out those whose largest possible
   overlap is too small. What remains are candidate links; only enough of them
   to connect their sets are kept.
3. Within each connected group of candidates the full sets are compared. A large
   group is first taken apart: sets stay together only where they agree in all their
   n-grams of some range of fingerprints, as similar sets must. What is still large
   is compared with its most typical set, the hub. Only sets that don't link with
   it have to be compared with all others.

A comparison is skipped only where both sets are connected already, so large
groups of copies cost little and no link between different texts is lost. Groups
beyond ``BLOCK`` sets or ``BLOCK_NGRAMS`` n-grams are dealt out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import components
from blotter.llm.words import Words, gather, mix, runs, slices
from blotter.session import materialize
from blotter.sources.tables import read_table

#: Words per n-gram and least similarity in hundredths, for training text.
WORDS, PERCENT = 5, 80
#: Bits of a token bitmap.
BITS = 512
#: Sets compared by one task at most, besides as many of another block.
BLOCK = 6_000
#: N-grams, of 8 bytes each, in a block of full sets.
BLOCK_NGRAMS = 4_000_000
#: N-grams by which a large group's most typical set is chosen.
TYPICAL = 32
LEAF = 32
#: Bits that tell which rows are wanted, 4 MB for any number of rows.
ROW_BITS = 1 << 25


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as sorted fingerprints, and where each text's start.

    Words are lower-cased in A-Z. A text of fewer than n words has its whole
    sequence as one n-gram; a text without words has none.
    """
    words = Words(texts, lower=True)
    prints, counts = words.fingerprints(), words.counts()
    grams = runs(prints, n)
    size = np.maximum(counts - n + 1, 0)
    row = np.repeat(np.arange(len(texts)), size)
    values = grams[gather(words.first[:-1], size)]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = [runs(prints[words.first[r] : words.first[r + 1]], counts[r])[0] for r in short]
        # marked with the length, so that it equals no longer text's n-gram
        values = np.concatenate([values, mix(np.array(whole, np.uint64) + counts[short].astype(np.uint64))])
        row = np.concatenate([row, short])
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    values, row = values[new], row[new]
    return values, np.searchsorted(row, np.arange(len(texts) + 1))


def similar(common, a, b, percent: int):
    """Whether sets of sizes a and b with so many common members are similar enough."""
    return 100 * common >= percent * (a + b - common)


def _spare(size, percent: int):
    """How many members at most a set of this size has that a similar set lacks."""
    return size - -(-percent * size // 100)


def _shared_at_least(size, percent: int):
    """How many of its first ``_spare + this`` members a set has in common with a similar one of its size."""
    return _spare(size, percent) // 4 + 1


def _describe(n: int, percent: int):
    """Per text: its number of n-grams, a fingerprint of the set, a bitmap, and the shared-prefix n-grams."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, first = ngram_sets(batch.column(1), n)
            size = np.diff(first)
            row = np.repeat(np.arange(len(size)), size)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(1)))])
            node = mix(total[first[1:]] - total[first[:-1]] + size.astype(np.uint64)).view(np.int64)
            bitmap = np.zeros((len(size), BITS), bool)
            bitmap[row, (values % np.uint64(BITS)).astype(np.int64)] = True
            packed = np.packbits(bitmap, axis=1).tobytes()
            prefix = np.where(size > 0, _spare(size, percent) + _shared_at_least(size, percent), 0)
            tokens = values[gather(first[:-1], prefix)].view(np.int64)
            width = BITS // 8
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(size),
                    pa.array(node),
                    pa.array([packed[i : i + width] for i in range(0, len(packed), width)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(prefix)]), pa.int32()), pa.array(tokens)),
                ],
                names=["row", "size", "node", "bitmap", "tokens"],
            )

    return describe


class SignatureTree:
    """Sets under one token, sorted by size and halved down to leaves of LEAF sets."""

    def __init__(self, size: np.ndarray, bits: np.ndarray, start: int, end: int):
        self.start, self.end = start, end
        self.low, self.high = size[start], size[end - 1]
        self.union = np.bitwise_or.reduce(bits[start:end])
        self.filled = int(np.bitwise_count(bits[start:end]).sum(axis=1).min())
        middle = (start + end) // 2
        self.parts = (
            [SignatureTree(size, bits, start, middle), SignatureTree(size, bits, middle, end)] if end - start > LEAF else []
        )

    def may_link(self, other: SignatureTree, percent: int) -> bool:
        """Whether any set here can be similar to any set of ``other``, whose sizes are not smaller."""
        if 100 * self.high < percent * other.low:
            return False
        shared = int(np.bitwise_count(self.union & other.union).sum())
        overlap = min(self.high - max(self.filled - shared, 0), other.high - max(other.filled - shared, 0))
        return bool(similar(overlap, max(self.low, overlap), max(other.low, overlap), percent))


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def candidate_links(size: np.ndarray, bits: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which may be similar, judging by size and bitmap.

    ``size`` must ascend. Of the links within a connected group, enough to
    connect it are returned.
    """
    tree = SignatureTree(size, bits, 0, len(size))
    parent, links = np.arange(len(size)), []
    todo = [(tree, tree)]
    while todo:
        a, b = todo.pop()
        if not a.may_link(b, percent):
            continue
        if a.parts or b.parts:
            left, right = a.parts or [a], b.parts or [b]
            if a is b:
                todo += [(left[0], left[1]), (left[1], left[1]), (left[0], left[0])]
            else:
                todo += [(x, y) for x in left for y in right]
            continue
        i, j = np.arange(a.start, a.end), np.arange(b.start, b.end)
        while (parent[parent[i]] != parent[i]).any():
            parent[i] = parent[parent[i]]
        while (parent[parent[j]] != parent[j]).any():
            parent[j] = parent[parent[j]]
        apart = parent[i][:, None] != parent[j][None, :]
        if not apart.any():
            continue
        x, y = bits[i][:, None, :], bits[j][None, :, :]
        overlap = np.minimum(
            size[i][:, None] - np.bitwise_count(x & ~y).sum(axis=2, dtype=np.int64),
            size[j][None, :] - np.bitwise_count(y & ~x).sum(axis=2, dtype=np.int64),
        )
        for p, q in np.argwhere(apart & similar(overlap, size[i][:, None], size[j][None, :], percent)).tolist():
            p, q = i[p], j[q]
            if (r := _root(parent, p)) != (s := _root(parent, q)):
                parent[max(r, s)] = min(r, s)
                links.append((p, q))
    return links


def _token_groups(percent: int):
    """Candidate links among the sets of each (token, cell); many groups arrive in one partition, sorted."""

    def links_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        node = table.column("node").to_numpy()
        size = table.column("size").to_numpy()
        joined = b"".join(table.column("bitmap").to_pylist())
        bits = np.frombuffer(joined, np.uint64).reshape(len(node), -1)
        keys = table.column("token").to_numpy(), table.column("cell").to_numpy()
        new = np.r_[True, (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])]
        first = np.flatnonzero(new)
        length = np.diff(first, append=len(node))
        group = np.cumsum(new)
        found_a, found_b = [], []
        small = np.repeat(length <= LEAF, length)
        for apart in range(1, LEAF):  # all small groups at once
            i = np.flatnonzero(small[apart:] & (group[apart:] == group[:-apart]))
            if not len(i):
                break
            j = i + apart
            i, j = i[100 * size[i] >= percent * size[j]], j[100 * size[i] >= percent * size[j]]
            overlap = np.minimum(
                size[i] - np.bitwise_count(bits[i] & ~bits[j]).sum(axis=1, dtype=np.int64),
                size[j] - np.bitwise_count(bits[j] & ~bits[i]).sum(axis=1, dtype=np.int64),
            )
            good = similar(overlap, size[i], size[j], percent)
            found_a.append(node[i[good]])
            found_b.append(node[j[good]])
        for start, n in zip(first[length > LEAF].tolist(), length[length > LEAF].tolist()):
            links = candidate_links(size[start : start + n], bits[start : start + n], percent)
            if links:
                a, b = np.array(links).T
                found_a.append(node[start + a])
                found_b.append(node[start + b])
        if not found_a:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        pairs = np.unique(np.column_stack([np.concatenate(found_a), np.concatenate(found_b)]), axis=0)
        return pairs[:, 0], pairs[:, 1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # the last group of a batch may go on in the next one
            token, cell = (batch.column(k).to_numpy() for k in (0, 1))
            change = np.flatnonzero((token[1:] != token[:-1]) | (cell[1:] != cell[:-1])) + 1
            cut = int(change[-1]) if len(change) else 0
            if held and (held[-1].column(0)[0].as_py(), held[-1].column(1)[0].as_py()) != (int(token[0]), int(cell[0])):
                a, b = links_of(pa.Table.from_batches(held))
                yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])
                held = []
            if cut:
                a, b = links_of(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])
                held = []
            held.append(batch.slice(cut))
        if held:
            a, b = links_of(pa.Table.from_batches(held))
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return scan


def _compare(percent: int):
    """Links among the full sets of one group, enough to connect what is similar."""

    def compare(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("members").to_pylist()]
        size = np.array([len(s) for s in sets], np.int64)
        # an index of the sets' first n-grams finds those sharing enough of them
        least = _shared_at_least(size, percent)
        first = _spare(size, percent) + least
        tokens = np.concatenate([s[:n] for s, n in zip(sets, first)])
        order = np.argsort(tokens, kind="stable")
        tokens, holder = tokens[order], np.repeat(np.arange(len(sets)), first)[order]
        links, waiting = [], np.arange(len(node))
        frontier: list[int] = []
        while len(waiting):
            if not frontier:
                frontier, waiting = [int(waiting[0])], waiting[1:]
                continue
            at = frontier.pop()
            own = sets[at][: first[at]]
            begin = np.searchsorted(tokens, own)
            shared = holder[gather(begin, np.searchsorted(tokens, own, side="right") - begin)]
            shared = np.bincount(shared, minlength=len(sets))[waiting]
            near = waiting[shared >= np.minimum(least[at], least[waiting])]
            linked = []
            for start in range(0, len(near), 512):
                part = near[start : start + 512]
                members = np.concatenate([sets[i] for i in part])
                place = np.minimum(np.searchsorted(sets[at], members), size[at] - 1)
                ends = np.cumsum(size[part])
                common = np.add.reduceat((sets[at][place] == members).astype(np.int64), ends - size[part])
                linked.append(part[similar(common, size[part], size[at], percent)])
            found = np.concatenate(linked) if linked else near
            links += [(node[at], node[i]) for i in found]
            frontier += found.tolist()
            waiting = waiting[~np.isin(waiting, found)]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _cells(sizes: DataFrame, key: str) -> DataFrame:
    """How many blocks each key's group of ``count`` sets is cut into."""
    return sizes.select(key, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))


def _dealt(rows: DataFrame) -> DataFrame:
    """Rows with a cell for each pair of blocks they take part in; one cell for an uncut group."""
    return _dealt_apart(rows.withColumns({"joined": F.lit(False), "joined_blocks": F.lit(0)}))


def _dealt_apart(rows: DataFrame) -> DataFrame:
    """Like :func:`_dealt`, but without pairs of blocks whose sets are all ``joined`` already.

    A group's joined sets are cut into ``joined_blocks`` blocks, numbered after its other ``blocks``.
    """
    hashed, joined = F.xxhash64("node"), F.col("joined")
    last = F.col("blocks") + F.col("joined_blocks") - 1
    block = F.when(joined, F.col("blocks") + F.pmod(hashed, F.greatest("joined_blocks", F.lit(1)))).otherwise(
        F.pmod(hashed, F.col("blocks"))
    )
    other = F.explode(F.sequence(F.lit(0), F.when(joined, F.col("blocks") - 1).otherwise(last)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return (
        rows.withColumn("block", block.cast("int"))
        .withColumn("other", other)
        .withColumn("cell", low * (last + 1) + high)
        .drop("blocks", "joined", "joined_blocks", "block", "other")
    )


def _blocks_of(chosen: Column) -> Column:
    """Into how many blocks a group's chosen sets are cut, by their number and their n-grams."""
    sets = F.count(F.when(chosen, 1)) / BLOCK
    ngrams = F.coalesce(F.sum(F.when(chosen, F.col("size"))), F.lit(0)) / BLOCK_NGRAMS
    return F.ceil(F.greatest(sets, ngrams)).cast("int")


def signatures(members: np.ndarray, percent: int) -> np.ndarray:
    """Fingerprints of parts of a set of sorted n-grams; two similar sets have at least one in common.

    The n-grams are cut into more ranges than two similar sets can have different
    n-grams, so some range is alike in both. Ranges with few n-grams, which also
    unrelated sets share, are left out as long as enough others remain. The number
    of ranges follows from the class of the size. Similar sets are at most one class
    apart, so each set is cut for its own class and for the one below.
    """
    size, ratio = len(members), 101 / percent
    own = int(np.log(size) / np.log(ratio))
    found = []
    # the most n-grams in which a similar set can differ: one of any size, and one that isn't larger
    for level, differing in ((own, size * (100 - percent) // percent), (own - 1, 2 * size * (100 - percent) // (100 + percent))):
        ranges = int(1.35 * ratio ** (level + 1) * (100 - percent) / percent) + 2
        at = ((members >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        held = np.bincount(at.astype(np.int64), minlength=ranges)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(members + np.uint64(1)))])
        ends = np.cumsum(held)
        alike = total[ends] - total[ends - held]
        # the differing + 1 fullest ranges, and all others that hold as many
        least = np.sort(held)[max(ranges - differing - 1, 0)]
        place = mix(np.arange(ranges, dtype=np.uint64) + np.uint64((level + 1) << 32))
        found.append(mix(alike + place)[held >= least])
    return np.concatenate(found)


def _sign(percent: int):
    """The signatures of full sets, one per row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                signed = [signatures(np.frombuffer(m.as_buffer(), np.uint64), percent) for m in part.column(1)]
                node = np.repeat(part.column(0).to_numpy(), [len(s) for s in signed])
                yield pa.record_batch([pa.array(np.concatenate(signed).view(np.int64)), pa.array(node)], names=["signature", "node"])

    return sign


def _taken_apart(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` with a new root for each part of a large group; sets that can't link are left out."""
    large = sets.groupBy("root").agg(_blocks_of(F.lit(True)).alias("blocks")).where("blocks > 1").select("root")
    large = materialize(large, "large-groups")
    if large.isEmpty():
        return sets
    signed = sets.join(large, "root", "left_semi").select("node", "members").mapInArrow(_sign(percent), "signature long, node long")
    edges = signed.selectExpr("node AS a", "min(node) OVER (PARTITION BY signature) AS b")
    parts = components(edges).withColumnRenamed("root", "part")
    apart = sets.join(large, "root", "left_semi").join(materialize(parts, "parts"), "node")
    return sets.join(large, "root", "left_anti").unionByName(apart.withColumn("root", F.col("part")).drop("part"))


def _link_with_hub(percent: int):
    """Whether each full set is similar to the hub of its group."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for members, hub in zip(batch.column(2), batch.column(3)):
                own, other = np.frombuffer(members.as_buffer(), np.uint64), np.frombuffer(hub.as_buffer(), np.uint64)
                place = np.minimum(np.searchsorted(other, own), len(other) - 1)
                close.append(bool(similar(int((other[place] == own).sum()), len(own), len(other), percent)))
            chosen = batch.select([0, 1]).filter(pa.array(close, pa.bool_()))
            yield pa.record_batch(chosen.columns, names=["a", "b"])

    return link


def _hub_links(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links between each large group's hub (a) and the sets similar to it (b), the hub itself included.

    ``sets`` holds root, node, size and members of all groups. The hub is the set
    whose smallest n-grams most others of the group have among theirs.
    """
    large = sets.groupBy("root").agg(_blocks_of(F.lit(True)).alias("blocks")).where("blocks > 1").select("root")
    large = materialize(large, "large-groups")
    tokens = members.select("node", F.explode(F.slice("tokens", 1, TYPICAL)).alias("token"))
    tokens = materialize(sets.join(large, "root", "left_semi").select("root", "node").join(tokens, "node"), "typical-ngrams")
    times = materialize(tokens.groupBy("root", "token").count(), "typical-counts")
    common = tokens.join(times, ["root", "token"]).groupBy("root", "node").agg(F.avg("count").alias("common"))
    hubs = common.groupBy("root").agg(F.max_by("node", F.struct("common", "node")).alias("node"))
    hubs = sets.join(hubs, ["root", "node"]).select("root", F.col("node").alias("hub"), F.col("members").alias("hub_members"))
    compared = sets.join(materialize(hubs, "hubs"), "root").select("hub", "node", "members", "hub_members")
    return materialize(compared.mapInArrow(_link_with_hub(percent), "a long, b long"), "hub-links")


def _links(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links a, b that connect all similar sets of each group; see :func:`_hub_links` for the columns."""
    near_hub = _hub_links(sets, members, percent)
    marked = sets.join(near_hub.select(F.col("b").alias("node"), F.lit(True).alias("joined")), "node", "left")
    marked = marked.withColumn("joined", F.coalesce("joined", F.lit(False)))
    blocks = marked.groupBy("root").agg(
        _blocks_of(~F.col("joined")).alias("blocks"), _blocks_of(F.col("joined")).alias("joined_blocks")
    )
    # groups that their hub connects as a whole are done with
    blocks = materialize(blocks.where("blocks > 0"), "group-blocks")
    rest = marked.join(blocks, "root").select("root", "node", "members", "joined", "blocks", "joined_blocks")
    return _dealt_apart(rest).groupBy("root", "cell").applyInArrow(_compare(percent), "a long, b long").unionByName(near_hub)


def _likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """All ``texts`` whose row is in ``wanted``, and a few others.

    Every task gets a bitmap of the wanted rows' fingerprints, so that a join by
    row needn't shuffle the texts it leaves out.
    """
    place = F.pmod("row", F.lit(ROW_BITS))
    bucket, bit = F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit")
    marked = wanted.select(bucket, bit).groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("marked"))
    is_marked = F.expr("shiftright(int(conv(hex(substring(marked, int(bit div 8) + 1, 1)), 16, 10)), int(bit % 8)) % 2 = 1")
    placed = texts.select("*", bucket, bit)
    return placed.join(F.broadcast(marked), (placed["bucket"] == marked["bucket"]) & is_marked, "left_semi").select(*texts.columns)


def _grouped(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Every document's group, stored: row (a number per distinct doc_id and text), doc_id, size, and root, the group."""
    key = F.xxhash64("doc_id", "text").alias("row")
    texts = documents.select(key, "text")
    described = texts.mapInArrow(
        _describe(words, percent), "row long, size long, node long, bitmap binary, tokens array<long>"
    )
    described = materialize(described, "ngram-sets")
    nodes = described.where("size > 0").groupBy("node").agg(F.min("row").alias("row"))
    members = materialize(described.join(nodes.select("row"), "row", "left_semi"), "distinct-sets")
    # A set too few of whose first n-grams occur anywhere else has no similar set:
    # passages shared with others bring no set any further than this.
    tokens = members.select("node", F.explode("tokens").alias("token"))
    shared = materialize(tokens.groupBy("token").count().where("count > 1").select("token"), "shared-tokens")
    held = tokens.join(shared, "token", "left_semi").groupBy("node").agg(F.count("*").alias("held"))
    smallest_partner = F.ceil(F.col("size") * percent / 100)
    spare = smallest_partner - F.ceil(smallest_partner * percent / 100)
    promising = members.join(held, "node").where(F.col("held") >= F.floor(spare / 4) + 1)
    members = materialize(promising.drop("held"), "promising-sets")
    # of the first _spare + 1 n-grams at least one is common to two similar sets
    first = F.slice("tokens", F.lit(1), (F.col("size") - F.ceil(F.col("size") * percent / 100) + 1).cast("int"))
    tokens = members.select("node", F.explode(first).alias("token"))
    # stored, so that the joins read plain shuffles, whose hot keys Spark can split
    shared = materialize(tokens.groupBy("token").count().where("count > 1"), "shared-tokens")
    groups = (
        tokens.join(_cells(shared, "token"), "token")
        .join(members.select("node", "size", "bitmap"), "node")
        .select("token", "node", "size", "bitmap", "blocks")
    )
    candidates = (
        _dealt(groups)
        .select("token", "cell", "node", "size", "bitmap")
        .repartition("token", "cell")
        .sortWithinPartitions("token", "cell", "size")
        .mapInArrow(_token_groups(percent), "a long, b long")
    )
    clusters = materialize(components(candidates), "candidate-groups")
    # stored, so that Spark knows how small it is and need not shuffle the texts
    wanted = materialize(clusters.join(members.select("node", "row", "size"), "node"), "candidates")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, first = ngram_sets(batch.column(1), words)
            sets = [values[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.record_batch([*batch.columns[2:], pa.array(sets, pa.binary())], names=["root", "node", "size", "members"])

    sets = _likely(texts, wanted).join(wanted, "row").select("row", "text", "root", "node", "size")
    sets = materialize(sets.mapInArrow(full_sets, "root long, node long, size long, members binary"), "full-sets")
    links = _links(_taken_apart(sets, percent), members, percent)
    linked = components(links)
    ids = documents.select(key, "doc_id").join(described.select("row", "size", "node").distinct(), "row")
    grouped = ids.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return materialize(grouped.select("row", "doc_id", "size", "root"), "groups")


def near_duplicate_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of every document under links of similar word n-gram sets.

    Two documents link when their sets' Jaccard similarity is at least
    ``percent`` hundredths. Returns doc_id, n_shingles (the set's size) and
    component_id, the smallest doc_id reachable by links. NULL texts and texts
    without words link with nothing; repeated rows are kept and link.
    """
    id_type = documents.schema["doc_id"].dataType
    smallest = _grouped(documents, words, percent)
    lowest = smallest.where("size > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return smallest.join(lowest, "root", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).cast(id_type).alias("component_id"),
    )


def drop_near_duplicates(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    The one with the smallest doc_id stays; one without an id only where none of
    the group has any. Rows that repeat both doc_id and text are one document.
    Texts without words are no duplicates of each other, so of those only
    repeats of the same id go.
    """
    groups = _grouped(documents, words, percent)
    linked = groups.where("size > 0")
    best = linked.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("best"))
    others = linked.join(best.select("root", F.col("best.row").alias("kept")), "root").where("row != kept")
    others = others.select("row").distinct()
    key = F.xxhash64("doc_id", "text")
    kept = documents.join(others, key == others["row"], "left_anti")
    repeated = groups.where("size > 0 OR doc_id IS NOT NULL").groupBy("row").count().where("count > 1").select("row")
    repeated = materialize(repeated, "repeated-rows")
    if repeated.isEmpty():
        return kept
    copies = kept.join(repeated, key == repeated["row"], "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, key == repeated["row"], "left_anti").unionByName(copies)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word n-grams, similarity of 0.85 or more.

    Columns: doc_id, n_shingles, component_id.
    """
    return near_duplicate_groups(read_table(spark, root, "documents"), words=4, percent=85)
