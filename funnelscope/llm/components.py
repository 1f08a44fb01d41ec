"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.storage import settled

LINKS = 1 << 20  # links that a task connects at once


def least_linked(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a link table, the least row it is connected to (its length if none)."""
    none = len(near)
    rows, before = np.where(near.any(1), np.arange(none), none), None
    while before is None or (rows != before).any():
        before = rows
        columns = np.where(near, rows[:, None], none).min(0)
        rows = np.minimum(rows, np.where(near, columns[None, :], none).min(1))
    return rows, columns


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's least neighbour."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the least of these."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    others = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.union(least.select("u", F.col("m").alias("v"))).distinct()


def _least_connected(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links, and the least node that each is connected to."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    u, v = ends[: len(u)], ends[len(u):]
    least = np.arange(len(nodes))
    while (least[u] != least[v]).any():
        np.minimum.at(least, np.maximum(least[u], least[v]), np.minimum(least[u], least[v]))
        while (least[least] != least).any():
            least = least[least]
    return nodes, nodes[least]


def _contracted(links: DataFrame, tasks: int) -> DataFrame:
    """Fewer links with the same components: each task points the nodes of its links at the least they lead to."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b["u"].to_numpy(), b["v"].to_numpy()) for b in batches if b.num_rows]
        if held:
            nodes, least = _least_connected(*map(np.concatenate, zip(*held)))
            yield pa.RecordBatch.from_arrays([pa.array(x[nodes != least]) for x in (nodes, least)], ["u", "v"])

    return links.coalesce(tasks).mapInArrow(task, links.schema)


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the least node it is connected to.

    ``links`` has the ends of each link as ``u`` and ``v``.  Nodes that are the
    least of their component, or have no link, are left out.
    """
    links = settled(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
    tasks = -(-links.count() // LINKS) or 1
    links = settled(_contracted(links, tasks))
    # What one task connected needs no rounds, each of which shuffles the links several times.
    before, now = None, state(links) if tasks > 1 else None
    while now != before:
        links = settled(_small_star(_large_star(links)))
        before, now = now, state(links)
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
