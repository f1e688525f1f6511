"""Groups of rows: connected groups of a graph held as links, and groups too large for one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentsieve.session import materialize

#: Most rows of a group that one task searches at once; larger groups are dealt into cells.
GROUP_ROWS = 20_000


def connected_components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """Give every node of ``links`` (columns ``a`` and ``b``) the smallest node that it can reach.

    Each round first hangs every node's larger neighbours on its smallest
    neighbour, then its smaller neighbours, so chains shorten quickly and no
    step gathers a node's neighbours in one row. Rounds are written to the
    shared checkpoint folder. Links with a null end and loops are ignored.
    Returns ``node`` and ``component``; nodes without links don't appear.
    """
    tree = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    mark = _mark(tree)
    for _ in range(rounds):
        if not mark[0]:
            break
        tree = materialize(_hang_smaller(_hang_larger(tree)), "links")
        before, mark = mark, _mark(tree)
        if mark == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {rounds} rounds")
    roots = tree.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _mark(tree: DataFrame) -> tuple:
    """Row count and an order-free digest of the links."""
    return tuple(tree.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hang_larger(tree: DataFrame) -> DataFrame:
    both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _hang_smaller(tree: DataFrame) -> DataFrame:
    least = tree.groupBy("a").agg(F.min("b").alias("least"))
    moved = tree.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def split_large_groups(rows: DataFrame, keys: list[str], member: str, most: int = GROUP_ROWS, one_in: int = 32, weight: Column | None = None) -> DataFrame:
    """Add ``cell``, so that no (keys, cell) has many more than ``2 * most`` rows and any two rows of a group share a cell.

    With ``weight``, rows count as much as that column says. Which groups are large
    is estimated from one row in ``one_in``; that decides only how a group is split,
    not what is compared.
    """
    seen = rows.where(F.pmod(F.xxhash64(member), F.lit(one_in)) == 0) if one_in > 1 else rows
    large = seen.groupBy(*keys).agg((F.sum(F.lit(1) if weight is None else weight) * one_in).alias("size")).where(F.col("size") > most)
    large = materialize(large.select(*keys, F.ceil(F.col("size") / most).cast("int").alias("parts")), "large-groups")
    if large.isEmpty():
        return rows.withColumn("cell", F.lit(0).cast("long"))
    own = F.pmod(F.xxhash64(F.lit(7), F.col(member)), F.col("parts"))
    meet = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))
    cells = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(meet)
    return rows.join(large, keys, "left").select(*rows.columns, F.explode(cells).alias("cell"))


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str], at_least: int = 50_000) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Re-cut frames that are sorted by ``keys`` between groups; yields each with the positions where its groups begin and end."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) < at_least:
            continue
        whole = pd.concat(held, ignore_index=True)
        edges = _edges(whole, keys)
        if len(edges) > 2:
            yield whole.iloc[: edges[-2]], edges[:-1]
        held = [whole.iloc[edges[-2]:]]
    if held and sum(map(len, held)):
        whole = pd.concat(held, ignore_index=True)
        yield whole, _edges(whole, keys)


def _edges(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    new = np.zeros(len(frame), dtype=bool)
    new[0] = True
    for key in keys:
        values = frame[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), len(frame))


def join_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the sets of i and j; ``labels`` holds the first position of each position's set."""
    while True:
        x, y = labels[i], labels[j]
        apart = x != y
        if not apart.any():
            return
        i, j, x, y = i[apart], j[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (up := labels[labels])).any():
            labels[:] = up
