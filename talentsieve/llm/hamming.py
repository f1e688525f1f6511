"""Self-joins of 64-bit fingerprints by Hamming distance.

Fingerprints that differ in at most d bits agree in at least two of d + 2
blocks of bits. So each fingerprint is dealt to one group per pair of blocks,
and only groups are searched. Inside a group, a binary trie is walked against
itself: pairs of nodes go down together, the bits in which they differ add up,
and a pair is dropped as soon as they exceed the budget.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentsieve.operators.groups import GROUP_ROWS, join_labels, split_large_groups, whole_groups

BITS = 64
#: Node pairs and fingerprint pairs held in memory at once; more take longer, as they outgrow the cache.
PAIRS_AT_ONCE = 1 << 16


def block_masks(distance: int) -> list[int]:
    """Masks, as signed 64-bit numbers, of every two of ``distance + 2`` blocks of bits."""
    edges = [BITS * k // (distance + 2) for k in range(distance + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]


def deal_by_blocks(prints: DataFrame, distance: int) -> DataFrame:
    """One row for each fingerprint (column ``print``) and pair of blocks: ``pair`` and the bits there, ``bits``."""
    keys = [F.struct(F.lit(k).cast("short").alias("pair"), F.col("print").bitwiseAND(F.lit(mask)).alias("bits")) for k, mask in enumerate(block_masks(distance))]
    return prints.select("*", F.explode(F.array(*keys)).alias("key")).select(*prints.columns, "key.pair", "key.bits")


def close_pairs(prints: np.ndarray, edges: np.ndarray, distance: int, leaf: int = 64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of the fingerprints of one group that differ in at most ``distance`` bits.

    ``prints`` is unsigned and sorted within each group, so a trie node is a
    range of it. Node pairs with at most ``leaf`` pairs of fingerprints are
    compared directly.
    """
    ones: dict[int, np.ndarray] = {}
    low, high = edges[:-1], edges[1:]
    roots = np.stack([low, high, low, high, np.full_like(low, distance)])[:, high - low > 1]
    stack = [(BITS - 1, roots)]
    while stack:
        bit, nodes = stack.pop()
        if nodes.shape[1] > PAIRS_AT_ONCE:
            half = nodes.shape[1] // 2
            stack += [(bit, nodes[:, :half]), (bit, nodes[:, half:])]
            continue
        done = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2]) <= leaf
        if bit < 0:
            done[:] = True
        for i, j in _all_pairs(nodes[:, done]):
            near = (i < j) & (np.bitwise_count(prints[i] ^ prints[j]) <= distance)
            if near.any():
                yield i[near], j[near]
        a, c, d, f, left = nodes[:, ~done]
        if not len(a):
            continue
        if bit not in ones:
            ones[bit] = np.append(0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1))).astype(np.int64)
        b, e = c - (ones[bit][c] - ones[bit][a]), f - (ones[bit][f] - ones[bit][d])
        same, other = [a, b, d, e, left], [b, c, e, f, left]
        across, back = [a, b, e, f, left - 1], [x[a != d] for x in (b, c, d, e, left - 1)]
        below = np.concatenate([same, other, across, back], axis=1)
        stack.append((bit - 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] >= 0)]))


def _all_pairs(nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every position of a node pair's first range with every one of its second, some at a time."""
    a, b, c, d = nodes[:4]
    while len(a) and ((b - a) * (d - c)).max() > PAIRS_AT_ONCE and (b - a).max() > 1:
        middle, large = (a + b + 1) // 2, ((b - a) * (d - c) > PAIRS_AT_ONCE) & (b - a > 1)
        a, b, c, d = (np.concatenate(x) for x in ((a, middle[large]), (np.where(large, middle, b), b[large]), (c, c[large]), (d, d[large])))
    size = (b - a) * (d - c)
    part = np.cumsum(size) // PAIRS_AT_ONCE
    for k in np.unique(part):
        now = part == k
        n = size[now]
        of = np.repeat(np.arange(len(n)), n)
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        wide = (d - c)[now][of]
        yield a[now][of] + at // wide, c[now][of] + at % wide


def near_fingerprints(prints: DataFrame, distance: int, most: int = GROUP_ROWS, one_in: int = 32) -> DataFrame:
    """Link fingerprints that differ in at most ``distance`` bits, by way of one member of each group.

    ``prints`` has a ``print`` and a ``member`` column. Returns ``root`` and
    ``member`` for each group of blocks: all members that are linked there, the
    root with itself included. Two fingerprints in reach of each other always
    share a root, and a group of n gives n rows, not n * n.
    """
    return near_in_groups(deal_by_blocks(prints.select("print", "member"), distance), ["pair", "bits"], distance, most, one_in)


def near_in_groups(
    dealt: DataFrame, keys: list[str], distance: int, most: int = GROUP_ROWS, one_in: int = 32,
    able: Callable[[pd.DataFrame, np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """The links of ``near_fingerprints`` between fingerprints that are dealt to groups by ``keys`` in any other way.

    ``able`` can rule out pairs by further columns: it gets the rows and the positions of both sides.
    """
    kind = dict(dealt.dtypes)["member"]
    dealt = split_large_groups(dealt, keys, "member", most, one_in)
    keys = [*keys, "cell"]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, edges in whole_groups(frames, keys):
            signed = frame["print"].to_numpy()
            member = frame["member"].to_numpy()
            labels = np.arange(len(frame))
            # Sorted as signed numbers; with the top bit flipped, they are sorted as unsigned ones.
            for i, j in close_pairs(signed.astype(np.uint64) ^ np.uint64(1 << 63), edges, distance):
                if able is not None:
                    linked = able(frame, i, j)
                    i, j = i[linked], j[linked]
                join_labels(labels, i, j)
            moved = labels != np.arange(len(frame))
            rows = np.union1d(np.flatnonzero(moved), labels[moved])
            yield pd.DataFrame({"root": member[labels[rows]], "member": member[rows]})

    return dealt.repartition(*keys).sortWithinPartitions(*keys, "print").mapInPandas(search, f"root {kind}, member {kind}").distinct()
