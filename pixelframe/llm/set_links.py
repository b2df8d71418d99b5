"""Exact Jaccard links between the sets of candidate groups.

Candidate groups come from a similarity search that may put too much together
but misses nothing.  What is wanted are connected components, so a group is not
expanded into pairs: sets are compared with others one at a time, and the
comparison ends once every set outside the largest component has been compared.  In a group of a thousand close copies that takes a few comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.llm.groups import sorted_groups

#: Set elements that one task compares at once; larger groups are split.
BLOCK_ELEMENTS = 4_000_000


def with_blocks(members: DataFrame, block: int = BLOCK_ELEMENTS) -> DataFrame:
    """Give each member (id, grp, n) the blocks in which its set is compared.

    A group with more than ``block`` elements is dealt into slices, and each
    pair of slices is a block: every two sets of a group meet in some block.
    Adds ``blocks`` (array<bigint>) to the columns of ``members``.  Only the large
    groups are looked up, and there are few of them, so no member is shuffled.
    """
    large = members.groupBy("grp").agg(F.sum("n").alias("total")).where(F.col("total") > block).select(
        "grp", F.ceil(F.col("total") * 2 / block).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts").cast("bigint")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("own"))
    return members.join(F.broadcast(large), "grp", "left").withColumn("own", own).select(*members.columns, F.when(
        F.col("parts").isNull(), F.array(F.xxhash64("grp"))).otherwise(F.transform(
            others, lambda other: F.xxhash64("grp", F.least("own", other), F.greatest("own", other))))
        .alias("blocks"))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, end to end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def group_links(values: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """Component label (a row number) of each set values[starts[i]:starts[i + 1]].

    Two sets can only be similar if they share one of their rarest items: of n
    items, those that a set has besides ``percent`` of them, and one more.  So a set
    is compared with those alone that its rarest items lead to.
    """
    rows = len(starts) - 1
    sizes, label = np.diff(starts), np.arange(rows)
    _, codes, often = np.unique(values, return_inverse=True, return_counts=True)
    _, codes = np.unique(often[codes] * len(often) + codes, return_inverse=True)  # numbered from the rarest on
    owner = np.repeat(label, sizes)
    codes = codes[np.lexsort((codes, owner))]
    rare = sizes - -(-percent * sizes // 100) + 1
    leads = _ranges(starts[:-1], starts[:-1] + np.minimum(rare, sizes))
    by_item = leads[np.argsort(codes[leads], kind="stable")]
    holders, items = owner[by_item], codes[by_item]
    mark, waiting, largest = np.zeros(len(values) + 1, bool), np.ones(rows, bool), 0
    while True:
        left = np.flatnonzero(waiting & (label != largest))
        if not len(left):
            return label
        for row in left:
            if label[row] == largest:
                continue
            waiting[row] = False
            own = codes[starts[row]:starts[row + 1]]
            first = own[:rare[row]]
            near = holders[_ranges(np.searchsorted(items, first), np.searchsorted(items, first, "right"))]
            near = np.unique(near[label[near] != label[row]])
            if not len(near):
                continue
            mark[own] = True
            found = mark[codes[_ranges(starts[near], starts[near + 1])]]
            mark[own] = False
            shared = np.add.reduceat(found, np.r_[0, np.cumsum(sizes[near])[:-1]], dtype=np.int64)
            linked = near[100 * shared >= percent * (sizes[near] + sizes[row] - shared)]
            if len(linked):
                joined = np.unique(label[np.r_[row, linked]])
                label[np.isin(label, joined)] = joined[0]
                largest = np.bincount(label).argmax()


Batches = Iterator[pa.RecordBatch]


def exact_links(sets: DataFrame, percent: int, make: Callable[[Batches], Batches] | None = None) -> DataFrame:
    """Links (a, b) that connect what is similar within each block.

    ``sets`` has (block: bigint, id: bigint, items: array<bigint>) with distinct
    items.  Two sets are similar if 100 * intersection >= percent * union.  With
    ``make``, ``sets`` has something smaller to send than items, and ``make``
    turns its batches into these columns, rows in the same order.
    """
    def compare(batches: Batches) -> Batches:
        for table, bounds in sorted_groups(make(batches) if make else batches, "block"):
            ids = np.asarray(table.column("id"))
            lists = table.column("items").combine_chunks()
            lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
            at, values = np.asarray(lists.offsets), np.asarray(lists.values)
            a, b = [], []
            for first, end in zip(bounds[:-1], bounds[1:]):
                if end - first > 1:
                    starts = at[first:end + 1]
                    label = group_links(values[starts[0]:starts[-1]], starts - starts[0], percent)
                    away = np.flatnonzero(label != np.arange(end - first))
                    a.append(ids[first + away])
                    b.append(ids[first + label[away]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))],
                                                 names=["a", "b"])

    return (sets.repartition("block").sortWithinPartitions("block", "id")
            .mapInArrow(compare, "a bigint, b bigint"))
