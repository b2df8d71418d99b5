"""Groups of rows inside sorted partitions, written intermediate tables, and connected components.

``sorted_groups`` hands each group of equal keys to NumPy code without a Python
call per row.  ``components`` finds the connected components of a graph that is
spread over the cluster: every round each vertex joins one of its neighbours and
the graph shrinks by a constant factor, so no task ever holds a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the cluster's shared folder and read it back.

    Later steps, and tasks that are run again after an executor was lost, start
    from the written table.  Unlike a checkpoint, it comes back without the
    constraints of the plan that made it, which grow without end in a loop.
    """
    path = shared_dir(df.sparkSession, "tables", unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by ``key``, with the groups' bounds.

    Groups that end in the same batch come together; group i of a table is rows
    bounds[i] to bounds[i + 1].
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(key))
        cut = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
        if held and (cut or np.asarray(held[-1].column(key))[-1] != keys[0]):
            yield _bounded(pa.Table.from_batches([*held, batch.slice(0, cut)]), key)
            held = []
        elif cut:
            yield _bounded(pa.Table.from_batches([batch.slice(0, cut)]), key)
        held.append(batch.slice(cut))
    if held:
        yield _bounded(pa.Table.from_batches(held), key)


def _bounded(table: pa.Table, key: str) -> tuple[pa.Table, np.ndarray]:
    keys = np.asarray(table.column(key))
    return table.combine_chunks(), np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (a, b: bigint).

    Returns one row (id, component) per vertex that has an edge to another one;
    ``component`` is the smallest id that it can reach.
    """
    edges = stored(edges.where("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    joined: list[DataFrame] = []
    while not edges.isEmpty():
        # Each vertex joins its first neighbour, if that comes before itself.  The
        # order is by id, which folds stars around their smallest id at once, and
        # every other round random, which keeps long chains from folding slowly.
        turn = len(joined)

        def rank(name: str):
            return F.xxhash64(name, F.lit(turn)) if turn % 2 else F.col(name)

        both = edges.union(edges.select("b", "a"))
        near = both.groupBy("a").agg(F.min(F.struct(rank("b").alias("rank"), F.col("b").alias("id"))).alias("first"))
        moved = stored(near.select(F.col("a").alias("id"), F.when(
            F.col("first.rank") < rank("a"), F.col("first.id")).otherwise(F.col("a")).alias("to")))
        joined.append(moved)
        left, right = moved.toDF("a", "to_a"), moved.toDF("b", "to_b")
        edges = stored(edges.join(left, "a").join(right, "b").where("to_a <> to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    if not joined:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = joined.pop()
    while joined:
        later = found.toDF("to", "end")
        found = joined.pop().join(later, "to", "left").select("id", F.coalesce("end", "to").alias("to"))
    found = stored(found)
    smallest = found.groupBy("to").agg(F.min("id").alias("component"))
    return found.join(smallest, "to").select("id", "component")
