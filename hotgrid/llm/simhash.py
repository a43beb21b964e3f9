"""SimHash near-duplicates by a hierarchical index in Gray order.

A fingerprint holds the majority bits of the hashes of a text's shingles.
Fingerprints within ``distance`` bits agree wholly on one of distance + 1
bands, which deals the search out over the cluster. Within a band value the
fingerprints are sorted by Gray rank, where neighbours differ in few bits;
nodes over runs of them hold the bits their members share, and the search adds
up differences from the top down, leaving a node as soon as they exceed the
distance and taking it whole once no member can exceed it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from hotgrid.llm.common import Forest, batch_of, components, keeping_columns, utf8, written

BITS = 64
FANOUT = 8
#: Pairs of a fingerprint and a node that one step of the search holds at a time.
FRONTIER = 2_000_000


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """A bit is 1 if over half of the text's shingles have it in their XXH64; a text without words gives 0."""
    tokens = text.lower().split()  # on bytes both touch ASCII only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate(len(t) + 1 for t in tokens))
    starts = [0, *ends[: max(0, len(tokens) - words)]]
    hashes = b"".join([xxh64_digest(joined[a : b - 1], seed) for a, b in zip(starts, ends[min(words, len(tokens)) - 1 :], strict=True)])
    rows, ones = np.frombuffer(hashes, np.uint8).reshape(-1, 8), np.zeros(BITS, np.int64)
    for i in range(0, len(rows), 8192):  # bounded memory for very long texts
        ones += np.unpackbits(rows[i : i + 8192], axis=1).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t, words, seed) for t in utf8(batch.column("text"))], dtype=np.uint64)
        yield batch_of((*batch.schema.names, "_simhash"), (*batch.columns, pa.array(prints.view(np.int64))))


def simhash(docs: DataFrame, words: int = 4, seed: int = 42) -> DataFrame:
    """``docs`` with ``_simhash``, the SimHash of ``text`` as a signed long; null texts count as empty."""
    docs = docs.drop("_simhash")
    return docs.mapInArrow(partial(_fingerprints, words=words, seed=seed), docs.select("*", F.lit(0).cast("long").alias("_simhash")).schema)


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each 64-bit word in the reflected Gray code."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_links(group: np.ndarray, bits: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions that link all fingerprints of a group within ``distance`` bits of each other.

    A pair of the result is always within the distance. A pair of fingerprints
    within it is in the result, or joined by a chain of such pairs.
    ``group`` and ``bits`` are sorted by group and Gray rank.
    """
    # Levels from the leaves up: the bits all members have, those any has, and the first member of each node.
    first = [np.arange(len(bits))]
    all_of, any_of, owner = [bits], [bits], [group]
    while len(np.unique(owner[-1])) < len(owner[-1]):
        own = owner[-1]
        new = np.concatenate([[True], own[1:] != own[:-1]])
        start = np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))
        cut = np.flatnonzero((np.arange(len(own)) - start) % FANOUT == 0)
        all_of.append(np.bitwise_and.reduceat(all_of[-1], cut))
        any_of.append(np.bitwise_or.reduceat(any_of[-1], cut))
        owner.append(own[cut])
        first.append(cut)
    last = len(first) - 1
    size = [np.diff(np.append(f, len(below))) for f, below in zip(first[1:], owner, strict=False)]
    head = [first[0]]
    for f in first[1:]:
        head.append(head[-1][f])
    # Members of a node with so few free bits are all within the distance of each other: one star links them.
    for level in range(1, last + 1):
        free = np.bitwise_count(all_of[level] ^ any_of[level])
        tight = np.flatnonzero((free <= distance) & (size[level - 1] > 1))
        child = np.repeat(first[level][tight] - np.cumsum(size[level - 1][tight]) + size[level - 1][tight], size[level - 1][tight]) + np.arange(size[level - 1][tight].sum())
        yield np.repeat(head[level][tight], size[level - 1][tight]), head[level - 1][child]
    top_of = np.searchsorted(owner[last], group)
    for begin in range(0, len(bits), 50_000):
        query = np.arange(begin, min(begin + 50_000, len(bits)))
        stack = [(last, query, top_of[query], np.zeros(len(query), np.int64), np.zeros(len(query), np.uint64))]
        while stack:
            level, q, node, gone, known = stack.pop()
            if len(q) > FRONTIER:
                half = len(q) // 2
                stack += [(level, q[s], node[s], gone[s], known[s]) for s in (slice(half), slice(half, None))]
                continue
            shared = ~(all_of[level][node] ^ any_of[level][node])
            gone = gone + np.bitwise_count((bits[q] ^ all_of[level][node]) & shared & ~known)
            free = BITS - np.bitwise_count(shared).astype(np.int64)
            # Each pair once: the query comes before the node's last member.
            end = head[level][np.minimum(node + 1, len(head[level]) - 1)]
            near = (gone <= distance) & ((q < end) | (node == len(head[level]) - 1))
            whole = near & ((gone + free <= distance) & ((free <= distance) | (level == 0)))
            if whole.any():
                yield q[whole], head[level][node[whole]]
            go = near & ~whole
            if level and go.any():
                q, node, gone, shared = q[go], node[go], gone[go], shared[go]
                n = size[level - 1][node]
                at = np.repeat(first[level][node] - np.cumsum(n) + n, n) + np.arange(n.sum())
                stack.append((level - 1, np.repeat(q, n), at, np.repeat(gone, n), np.repeat(shared, n)))


def _search(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of one partition that share a band value."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    key = table["band"].to_numpy()
    bits, node = table["bits"].to_numpy().view(np.uint64), table["node"].to_numpy()
    order = np.lexsort((gray_rank(bits), key))
    bits, node = bits[order], node[order]
    group = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
    forest = Forest()
    for a, b in near_links(group, bits, distance):
        for x, y in set(zip(node[a].tolist(), node[b].tolist(), strict=True)):
            forest.union(x, y)
    stars = np.array(forest.stars(), dtype=np.int64).reshape(-1, 2)
    yield batch_of(("a", "b"), (pa.array(stars[:, 0]), pa.array(stars[:, 1])))


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, seed: int = 42) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the text, with fingerprint, component_id and kept.

    ``fingerprint`` is in hexadecimal; ``component_id`` is the smallest doc_id
    reachable over links of ``distance`` bits or less, itself included;
    ``kept`` holds for one row of each such group, one with that id. Null and
    empty texts have fingerprint zero and link like any other, and so do rows
    without an id. Equal fingerprints enter the search once.
    """
    docs = docs.drop("fingerprint", "component_id", "kept", "_row")
    prints = written(simhash(docs, words, seed).drop("text").withColumn("_row", F.monotonically_increasing_id()), "fingerprints")
    return _grouped(prints, distance)


def drop_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps: one for each group, with all their columns."""

    def kept(plain: DataFrame) -> DataFrame:
        prints = written(simhash(plain, words, seed).withColumn("_row", F.monotonically_increasing_id()), "fingerprints")
        return _grouped(prints, distance).where("kept")

    return keeping_columns(docs, ("doc_id", "text"), kept)


def _grouped(prints: DataFrame, distance: int) -> DataFrame:
    owner = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), F.col("_row").alias("row"))
    distinct = written(prints.groupBy(F.col("_simhash").alias("bits")).agg(F.min("_row").alias("node"), F.min(owner).alias("owner")), "distinct")
    edge = [round(i * BITS / (distance + 1)) for i in range(distance + 2)]
    bands = F.array(*[
        F.xxhash64(F.lit(i), F.shiftrightunsigned("bits", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)))
        for i, (lo, hi) in enumerate(zip(edge, edge[1:], strict=False))
    ])
    dealt = distinct.select("bits", "node", F.explode(bands).alias("band")).repartition("band")
    groups = components(dealt.mapInArrow(partial(_search, distance=distance), "a long, b long"))
    named = distinct.join(groups, F.col("node") == F.col("id"), "left").select(
        F.col("bits").alias("_bits"), "owner", F.coalesce("component_id", "node").alias("_group"))
    least = named.groupBy(F.col("_group").alias("_of")).agg(F.min("owner").alias("_first"))
    known = named.join(least, F.col("_group") == F.col("_of")).select("_bits", "_first")
    return prints.join(known, F.col("_simhash") == F.col("_bits")).select(
        *[c for c in prints.columns if c not in ("_simhash", "_row")], F.lpad(F.lower(F.hex("_simhash")), 16, "0").alias("fingerprint"),
        F.when(F.col("_first.doc") < (1 << 63) - 1, F.col("_first.doc")).alias("component_id"), (F.col("_row") == F.col("_first.row")).alias("kept"),
    )
