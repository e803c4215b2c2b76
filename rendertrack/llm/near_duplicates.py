"""Group near-duplicate documents with b-bit MinHash.

Documents are compared by their sets of word shingles. Two documents are
linked when the sets' Jaccard similarity reaches the threshold, and groups are
what links connect.

1. Texts of the same words collapse into one node, so copies cost nothing later.
2. Each node's shingles give 128 minima. Bands of four whole minima are its
   bucket keys; of each minimum, four low bits are kept and packed into eight
   integers, from which the similarity of two nodes can be estimated by
   counting bits.
3. Each bucket's first node leads it. Every node is compared with two of its
   leaders: the first of all, and the one that the packed bits find most similar.
   That joins nearly all of a large group at two comparisons per node.
4. What is left are nodes that share a bucket with a group they aren't part of.
   Each is compared with all nodes around that group, in blocks, so that no link
   is lost and no task gets a whole group. A task returns only links that join
   something, never its pairs.

A link counts only once the whole sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rendertrack.llm.graphs import connected_groups
from rendertrack.llm.rows import LOWER, UPPER, map_rows, row_key, written

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

#: Minima a document, minima a band, and low bits kept of each. Two sets of
#: similarity 0.8 share none of the 32 bands once in 20 million pairs.
MINIMA = 128
BAND_ROWS = 4
LOW_BITS = 4
SIGNATURE_LONGS = MINIMA * LOW_BITS // 64

#: Pairs whose estimated similarity is lower are not compared in full. Of pairs
#: of similarity 0.8 that is one in 4 billion, far fewer than the bands miss.
LEAST_ESTIMATE = 0.55

#: Nodes of one bucket or group, or pairs of one node, that are handled together.
BLOCK = 1000

#: Shingles of such nodes that one task compares (some 200 MB).
BLOCK_SHINGLES = 4_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)
_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())
_SEEDS = np.random.default_rng(2024).integers(0, 1 << 63, (2, MINIMA), np.uint64)
_SCALE, _OFFSET = _SEEDS[0] * np.uint64(2) + np.uint64(1), _SEEDS[1]


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return (text or "").encode().translate(_LOWER).split()


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``size`` words; of fewer words, one
    hash of them all."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    run = np.full(count, size, np.uint64)
    for i in range(size):
        run = (run ^ hashes[i : i + count]) * _MIX
        run ^= run >> _SHIFT
    return np.unique(run)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of 128 hash functions over a set."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 2048):
        values = hashes[at : at + 2048, None] * _SCALE + _OFFSET
        np.minimum(least, values.min(0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    rows = least.reshape(-1, BAND_ROWS)
    keys = np.arange(len(rows), dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = (keys ^ rows[:, i]) * _MIX
        keys ^= keys >> _SHIFT
    return keys


def packed_bits(least: np.ndarray) -> np.ndarray:
    """Four low bits of each minimum, sixteen minima to an integer."""
    bits = ((least ^ least >> np.uint64(32)) & np.uint64((1 << LOW_BITS) - 1)).reshape(SIGNATURE_LONGS, -1)
    return np.bitwise_or.reduce(bits << np.arange(0, 64, LOW_BITS, dtype=np.uint64), axis=1)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two packed signatures, corrected for the minima that agree
    in their low bits by chance."""

    def differing(i: int) -> Column:
        x = a[i].bitwiseXOR(b[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        return F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))

    agree = 1 - reduce(add, map(differing, range(SIGNATURE_LONGS))) / MINIMA
    chance = 2.0**-LOW_BITS
    return (agree - chance) / (1 - chance)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``words_hash`` (the same for texts of the same words),
    ``n_shingles``, ``bands`` and ``signature``; the last two are null for a
    document without words."""

    def rows(doc_ids, texts, hashes) -> Iterator[tuple]:
        for doc_id, text, text_hash in zip(doc_ids, texts, hashes):
            words = words_of(text)
            name = xxhash.xxh3_128_digest(b" ".join(words))
            found = shingles(words, size)
            if len(found):
                least = minima(found)
                yield doc_id, text_hash, name, len(found), band_keys(least).view(np.int64), packed_bits(least).view(np.int64)
            else:
                yield doc_id, text_hash, name, 0, None, None

    schema = """doc_id long, text_hash long, words_hash binary, n_shingles long,
        bands array<long>, signature array<long>"""
    return map_rows(docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")), rows, schema)


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``words_hash`` and the whole set of ``shingles``."""

    def rows(texts) -> Iterator[tuple]:
        for text in texts:
            words = words_of(text)
            yield xxhash.xxh3_128_digest(b" ".join(words)), shingles(words, size).view(np.int64)

    return map_rows(docs.select("text"), rows, "words_hash binary, shingles array<long>")


def sets_of(wanted: DataFrame, nodes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``node`` and ``shingles`` for the ``wanted`` nodes; only their documents
    are read again."""
    wanted = wanted.select("node").distinct().join(nodes, "node")
    wanted = written(wanted.select("node", "words_hash", F.col("doc_id").alias("its_id")), "compared-documents")
    texts = docs.select("doc_id", "text").join(
        wanted.select("its_id").distinct(), F.col("doc_id").eqNullSafe(F.col("its_id")), "left_semi"
    )
    sets = shingle_sets(texts, size).join(wanted, "words_hash").select("node", "shingles")
    return written(sets.dropDuplicates(["node"]), "shingle-sets")


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """``bucket`` and ``node`` for buckets of more than one node, with the
    bucket's ``first`` node. Most buckets have one node only."""
    memberships = nodes.select("node", F.explode("bands").alias("bucket"))
    first = memberships.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("n"))
    first = written(first.where(F.col("n") > 1).drop("n"), "first-nodes")
    return written(memberships.join(first, "bucket"), "shared-buckets")


def leading_pairs(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each node (``b``) with two of its buckets' first nodes (``a``)."""
    led = shared.where(F.col("first") < F.col("node")).select(F.col("first").alias("a"), F.col("node").alias("b"))
    signatures = [nodes.select(F.col("node").alias(x), F.col("signature").alias(f"{x}_signature")) for x in "ab"]
    likeness = estimated_similarity(F.col("a_signature"), F.col("b_signature"))
    led = led.distinct().join(signatures[0], "a").join(signatures[1], "b").select("a", "b", likeness.alias("likeness"))
    likely = led.where(F.col("likeness") >= LEAST_ESTIMATE).groupBy("b")
    two = likely.agg(F.array_distinct(F.array(F.min("a"), F.max_by("a", "likeness"))).alias("a"))
    return two.select(F.explode("a").alias("a"), "b")


def confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` whose whole shingle sets are similar enough. The set of a
    node that leads many others is sent to several tasks."""
    pairs = written(pairs, "candidate-pairs")
    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), nodes, docs, size)

    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = written(blocks, "blocks-of-pairs")
    left = sets.join(blocks, sets["node"] == blocks["a"]).select(
        "a", F.col("shingles").alias("a_set"), each(F.col("blocks")).alias("block")
    )
    placed = pairs.join(blocks, "a").select("a", "b", one_of(F.col("blocks"), "b").alias("block"))
    right = placed.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set")), "b")
    # both / (a + b - both) >= percent / 100, with the intersection taken once
    both = F.size(F.array_intersect("a_set", "b_set"))
    similar = both * (100 + percent) >= (F.size("a_set") + F.size("b_set")) * percent
    return right.join(left, ["a", "block"]).where(similar).select("a", "b")


def each(blocks: Column) -> Column:
    """A row for each of so many blocks."""
    return F.explode(F.sequence(F.lit(1), blocks))


def one_of(blocks: Column, name: str) -> Column:
    """The block that a row belongs to, by a hash of a column."""
    return (F.pmod(F.xxhash64(name), blocks) + 1).cast("int")


def outsiders(shared: DataFrame, groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes that share a bucket with nodes of other groups and look like one of
    them: ``node``, its ``group``, and ``main``, the bucket's largest group."""
    placed = shared.drop("first").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    by_group = placed.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    mixed = (
        by_group.groupBy("bucket")
        .agg(F.count("*").alias("groups"), F.sum("n").alias("n"), F.max_by("group", F.struct("n", "group")).alias("main"))
        .where(F.col("groups") > 1)
        .select("bucket", "main", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    rows = placed.join(written(mixed, "bucket-groups"), "bucket").join(nodes.select("node", "signature"), "node")
    rows = written(rows, "mixed-buckets")
    others = rows.select(
        "bucket",
        one_of(F.col("blocks"), "node").alias("block"),
        F.col("group").alias("other_group"),
        F.col("signature").alias("other_signature"),
    )
    asked = rows.where(F.col("group") != F.col("main")).withColumn("block", each(F.col("blocks")))
    similar = estimated_similarity(F.col("signature"), F.col("other_signature")) >= LEAST_ESTIMATE
    same_block = (asked["bucket"] == others["bucket"]) & (asked["block"] == others["block"])
    found = asked.join(others, same_block & (F.col("group") != F.col("other_group")) & similar, "left_semi")
    return found.select("node", "group", "main").distinct()


def links_in_block(rows: pa.Table, percent: int) -> pa.Table:
    """Links between the asked nodes of a block and all its nodes, as few as
    join what belongs together.

    All shingles are sorted once; looking up those of one asked node then gives
    its number of common shingles with every other.
    """
    node, group, asked = (rows.column(name).to_numpy() for name in ("node", "group", "asked"))
    sets = rows.column("shingles").combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    values = sets.flatten().to_numpy()
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(len(node)), sizes)[order]
    starts = np.cumsum(sizes) - sizes
    own_values = sets.flatten().to_numpy()

    joined: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := joined.get(x, x)) != x:
            joined[x] = x = joined.get(up, up)
        return x

    links = []
    for i in np.flatnonzero(asked):
        mine = own_values[starts[i] : starts[i] + sizes[i]]
        first, stop = np.searchsorted(values, mine), np.searchsorted(values, mine, "right")
        counts = stop - first
        found = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        both = np.bincount(owner[found], minlength=len(node))
        similar = np.flatnonzero(both * (100 + percent) >= (sizes + sizes[i]) * percent)
        for k in similar[np.unique(group[similar], return_index=True)[1]]:
            a, b = root(int(group[i])), root(int(group[k]))
            if a != b:
                joined[a] = b
                links.append((int(node[k]), int(node[i])))
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def parts_of(rows: DataFrame, nodes: DataFrame, name: str) -> DataFrame:
    """Into how many parts the nodes of each ``main`` are dealt, so that neither
    many nodes nor long texts fill a task."""
    sized = rows.join(nodes.select("node", "n_shingles"), "node").groupBy("main")
    parts = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    return sized.agg(F.ceil(parts).cast("int").alias(name))


def remaining_links(
    shared: DataFrame, groups: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int
) -> DataFrame:
    """Links between :func:`outsiders` and all nodes around the groups they look
    like, those of the group and its other outsiders."""
    asked = written(outsiders(shared, groups, nodes), "outsiders")
    shares = parts_of(asked, nodes, "shares")
    known = groups.union(asked.select("main", "main")).distinct()
    inside = known.join(shares.select(F.col("main").alias("group")), "group", "left_semi")
    around = asked.select("node", "group", "main").union(inside.select("node", "group", F.col("group").alias("main")))
    around = written(around.distinct(), "around-groups")
    blocks = parts_of(around, nodes, "blocks")
    sizes = written(blocks.join(shares, "main"), "sizes-around-groups")
    sets = sets_of(around, nodes, docs, size)

    def with_sets(rows: DataFrame, block: Column, share: Column, is_asked: bool) -> DataFrame:
        placed = rows.join(sizes, "main").withColumn("block", block).withColumn("share", share)
        placed = placed.join(sets, "node").withColumn("asked", F.lit(is_asked))
        return placed.select("main", "block", "share", "node", "group", "asked", "shingles")

    rows = with_sets(around, one_of(F.col("blocks"), "node"), each(F.col("shares")), False)
    rows = rows.union(with_sets(asked, each(F.col("blocks")), one_of(F.col("shares"), "node"), True))

    def links(block: pa.Table) -> pa.Table:
        return links_in_block(block, percent)

    return rows.groupBy("main", "block", "share").applyInArrow(links, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``,
    ``words_hash``, ``n_shingles``, ``group_id`` (the smallest document id of its
    group) and ``group``, which tells groups apart where ids repeat.

    A document without words is linked with nothing. Rows that repeat an id
    are documents of their own with the same id. A null id is never a group's
    smallest unless the group has no other.
    """
    sketched = written(sketches(docs, shingle_words), "sketches")
    nodes = sketched.where(F.col("n_shingles") > 0).groupBy("words_hash").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(name).alias(name) for name in ("bands", "signature", "n_shingles"))
    )
    nodes = written(nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-texts")
    shared = shared_buckets(nodes)

    links = confirmed(leading_pairs(shared, nodes), nodes, docs, shingle_words, percent)
    links = written(links, "links")
    groups = connected_groups(links)
    more = remaining_links(shared, groups, nodes, docs, shingle_words, percent)
    groups = connected_groups(written(links.union(more), "links"))

    grouped = nodes.join(groups, "node").select("words_hash", "doc_id", "group")
    smallest = grouped.groupBy(F.col("group").alias("of")).agg(F.min("doc_id").alias("group_id"), F.min("words_hash").alias("group"))
    linked = grouped.drop("doc_id").withColumnRenamed("group", "node").join(
        smallest, F.col("node") == F.col("of")
    ).select("words_hash", "group_id", "group")
    alone = nodes.join(linked, "words_hash", "left_anti").select(
        "words_hash", F.col("doc_id").alias("group_id"), F.col("words_hash").alias("group")
    )
    group_ids = written(linked.union(alone), "group-ids")
    rows = sketched.select("doc_id", "text_hash", "words_hash", "n_shingles").join(group_ids, "words_hash", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("group_id")).otherwise(F.col("doc_id"))
    return rows.withColumn("group_id", own)


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """``docs`` with one row of each group: that of the smallest id, or one of
    these if rows repeat the id. All documents without words stay."""
    groups = near_duplicate_groups(docs, shingle_words, percent)
    key = F.struct("doc_id", "text_hash")
    first = F.min(F.struct(~F.col("doc_id").eqNullSafe(F.col("group_id")), key.alias("key")))
    chosen = groups.where(F.col("n_shingles") > 0).groupBy("group").agg(first["key"].alias("key")).select("key")
    chosen = chosen.union(groups.where(F.col("n_shingles") == 0).select(key).distinct())
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return rows.join(chosen, "key").groupBy("key").agg(F.first("row").alias("row")).select("row.*")
