"""Removal of passages that repeat across documents, by prefix-partitioned suffix trees.

A suffix starts at every word.  Suffixes are split into groups by a prefix of
variable length: the words up to the gram that hashes lowest among a suffix's
first ``min_words`` words.  Suffixes that agree for so long agree on that
prefix and land in one group, and neighbouring suffixes mostly share it, so
they travel as one row.

Each group is a subtree of the suffix tree.  Its suffixes are the leaves; those
that agree for ``min_words`` words or more hang below one deep inner node, whose
depth is the number of words until they part.  Nodes whose leaves all have the
same word before them only repeat the end of a longer passage; the others are
the group's maximal repeats, and their places are what is removed.  Words are
compared by the fingerprints of the ``min_words`` words from each place on.

A group too large for one task takes its longest prefix, the whole passage, and
goes through plain aggregates and joins, which Spark can split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm import text as texts
from pixelframe.llm.groups import sorted_groups, stored
from pixelframe.sources.tables import read_table

MIN_WORDS = 50
GRAM_WORDS = 10
#: Rows (runs of neighbouring suffixes) of the largest group that one task holds.
GROUP_ROWS = 200_000

_U = np.uint64
_PREFIXES = "grp bigint, id bigint, code bigint, start int, suffixes binary"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    span, out = 1, values
    while 2 * span <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[:len(out) - (width - span)], out[width - span:]) if width > span else out


def _suffix_runs(words: texts.Words, min_words: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with one group: group, text, first and last + 1 suffix; and all fingerprints."""
    gram = min(GRAM_WORDS, min_words)
    inside = words.inside(min_words)
    if not inside.any():
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    least = _least(words.windows(gram), min_words - gram + 1)
    owner = words.text_of_word()
    at = np.flatnonzero(inside)
    new = np.r_[True, (least[at[1:]] != least[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]])]
    heads = np.flatnonzero(new)
    starts, ends = at[heads], at[np.r_[heads[1:], len(at)] - 1] + 1
    return least[starts].view(np.int64), owner[starts], starts, ends, words.windows(min_words)


def _prefixes(min_words: int, count_only: bool):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch, "text"):
                words = texts.words(chunk.column("text"))
                group, owner, starts, ends, codes = _suffix_runs(words, min_words)
                if count_only:
                    found, count = np.unique(group, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count)], names=["grp", "n"])
                elif len(group):
                    # Whole fingerprints: a phrase in many documents has so many suffixes that fewer bytes would clash.
                    packed = codes.tobytes()
                    rows = pa.array(owner)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(group), chunk.column("id").take(rows), chunk.column("code").take(rows),
                         pa.array((starts - words.first[owner]).astype(np.int32)),
                         pa.array([packed[8 * a:8 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                        names=["grp", "id", "code", "start", "suffixes"])
    return split


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of a table's suffixes, the row of each, and its word position."""
    column = table.column("suffixes").to_pylist()
    sizes = np.array([len(s) // 8 for s in column], np.int64)
    codes = np.frombuffer(b"".join(column), _U)
    row = np.repeat(np.arange(len(sizes)), sizes)
    step = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return codes, row, np.asarray(table.column("start"))[row] + step


def _inner_nodes(codes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Deep inner nodes of subtrees whose leaves are given row by row, each row in the order of its text.

    ``codes`` are equal where leaves agree for the least depth.  Returns the node
    of each leaf, and per node its first leaf, how many words its leaves agree for
    beyond the least depth (as far as their rows go), and whether it is a maximal
    repeat.  A node may have a single leaf.
    """
    _, first, node, size = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
    here, left = np.arange(len(codes)), np.searchsorted(row, row, "right") - np.arange(len(codes))
    # levels[k] tells stretches of 2**k leaves apart; stretches that pass the end of their row are never asked for.
    levels = [codes]
    while 1 << len(levels) <= left.max(initial=0):
        half = 1 << (len(levels) - 1)
        levels.append(texts.mix(levels[-1] + texts.mix(np.roll(levels[-1], -half) ^ _U(half))))
    # How far each leaf of a shared node agrees with the node's first one, longest stretches first.
    leaf = np.flatnonzero((size > 1)[node])
    other, same = first[node[leaf]], np.zeros(len(leaf), np.int64)
    room = np.minimum(left[leaf], left[other])
    for k in range(len(levels) - 1, -1, -1):
        fits = np.flatnonzero(same + (1 << k) <= room)
        a, b = leaf[fits] + same[fits], other[fits] + same[fits]
        same[fits[levels[k][a] == levels[k][b]]] += 1 << k
    beyond = np.full(len(first), len(codes))
    np.minimum.at(beyond, node[leaf], same - 1)
    # A node is the end of a longer repeat if the leaves before its own are all those of one other node.
    before = np.where(np.r_[False, row[1:] == row[:-1]], np.r_[0, node[:-1]], -1)
    parent = before[first]
    alike = np.ones(len(first), bool)
    alike[node[before != parent[node]]] = False
    return node, first, beyond, ~(alike & (parent >= 0) & (size[parent] == size))


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Word spans (id, code, start, end) of (id, code, text) that also start in a row with a smaller id."""
    docs = docs.where("id IS NOT NULL")
    large = stored(docs.mapInArrow(_prefixes(min_words, True), "grp bigint, n bigint")
                   .groupBy("grp").agg(F.sum("n").alias("n")).where(F.col("n") > group_rows).select("grp"))
    runs = docs.mapInArrow(_prefixes(min_words, False), _PREFIXES)

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, "grp"):
            shared = np.diff(bounds) > 1
            if not shared.any():
                continue
            table = table.filter(pa.array(np.repeat(shared, np.diff(bounds))))
            ids = np.asarray(table.column("id"))
            codes, row, at = _unpack(table)
            codes = texts.mix(codes ^ texts.mix(np.asarray(table.column("grp")).view(_U))[row])
            node, first, beyond, maximal = _inner_nodes(codes, row)
            # Rows of a group are in the order of their ids: a node's first leaf has the smallest.
            again = np.flatnonzero(maximal[node] & (ids[row[first]][node] < ids[row]))
            if len(again):
                # Places of a row that touch become one span; the gap between rows keeps theirs apart.
                starts = again + row[again] * min_words
                ends = np.maximum.accumulate(starts + beyond[node[again]] + min_words)
                heads = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]])
                tails = np.r_[heads[1:], len(again)] - 1
                rows, begin = row[again[heads]], at[again[heads]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows]), pa.array(np.asarray(table.column("code"))[rows]),
                     pa.array(begin.astype(np.int32)),
                     pa.array((begin + ends[tails] - starts[heads]).astype(np.int32))],
                    names=["id", "code", "start", "end"])

    spans = "id bigint, code bigint, start int, end int"
    if large.isEmpty():
        return runs.repartition("grp").sortWithinPartitions("grp", "id").mapInArrow(subtrees, spans)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                table = pa.Table.from_batches([batch.slice(start, 4096)])
                codes, row, at = _unpack(table)
                node = texts.mix(codes ^ texts.mix(np.asarray(table.column("grp")).view(_U))[row])
                take = [pa.array(np.asarray(table.column(c))[row]) for c in ("id", "code")]
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), *take, pa.array(at.astype(np.int32))],
                                                 names=["node", "id", "code", "start"])

    small = runs.join(large, "grp", "left_anti").repartition("grp").sortWithinPartitions("grp", "id")
    suffixes = runs.join(large, "grp", "left_semi").mapInArrow(single, "node bigint, id bigint, code bigint, start int")
    first = suffixes.groupBy("node").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    again = suffixes.join(first, "node").where("first < id").select(
        "id", "code", "start", (F.col("start") + min_words).cast("int").alias("end"))
    return small.mapInArrow(subtrees, spans).union(again)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_words: int = MIN_WORDS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Remove the words of passages that also start in a document with a smaller id.

    A passage is ``min_words`` consecutive words.  All passages are judged on the
    input, not on what is left.  Returns per row: the id, ``n_words``,
    ``n_removed`` and ``kept`` (the words left, joined by one space).  A null text
    has no words.  Rows without an id lose nothing and take nothing from others;
    rows that share an id take nothing from each other.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("code"),
                       F.col(text_col).alias("text"))
    found = repeated_spans(docs, min_words, group_rows).distinct().groupBy("id", "code").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch, "text"):
                words = texts.words(chunk.column("text"))
                change = np.zeros(len(words.codes) + 1, np.int64)
                for name, step in (("starts", 1), ("ends", -1)):
                    lists = chunk.column(name)
                    at = np.asarray(lists.flatten())
                    row = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0)))
                    np.add.at(change, at + words.first[row], step)
                gone = np.cumsum(change)[:-1] > 0
                owner = words.text_of_word()
                removed = np.bincount(owner[gone], minlength=chunk.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("id"), pa.array(words.counts()), pa.array(removed), words.joined(~gone)],
                    names=["id", "n_words", "n_removed", "kept"])

    return docs.join(found, ["id", "code"], "left").select("id", "text", "starts", "ends").mapInArrow(
        cut, "id bigint, n_words bigint, n_removed bigint, kept string").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of each document without repeated passages."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
