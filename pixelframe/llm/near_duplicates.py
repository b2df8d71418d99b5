"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of distinct word shingles.  Each of several independent
trees branches the documents by one selected minwise token; nodes that are
still large branch again by further tokens, and small nodes are compared
exhaustively by their signatures.  A pair at the threshold of 0.75 shares the
token of a tree with probability 0.75, so it is missed by all of 12 trees with
a probability below 1e-7.  What the trees bring together is only a candidate
group: links are confirmed on the full sets.

Equal sets are one class from the start, represented by its smallest id, so a
text that was copied a million times costs one row.  Large groups of close
copies are never expanded into pairs (see ``set_links``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm import text as texts
from pixelframe.llm.groups import components, sorted_groups, stored
from pixelframe.llm.set_links import exact_links, with_blocks
from pixelframe.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75
TREES = 12
#: Minwise tokens per document; the trees select among them.
TOKENS = 64
#: Documents in a node that is compared exhaustively.
NODE_ROWS = 2000
#: Tokens by which a large node branches, and how often it may do so.
BRANCHES, DEPTH = 2, 10
#: Share of equal tokens from which two documents are candidates: over four
#: standard deviations below the threshold.
CANDIDATE = 0.5

_U = np.uint64
_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, TOKENS).astype(_U) * _U(2) + _U(1)


def shingle_sets(batch: pa.RecordBatch, shingle_words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Chunks of the batch with each row's sorted set of shingle fingerprints.

    Fewer words than a shingle are one shingle; a text without words has none.
    """
    for chunk in texts.chunks(batch, "text"):
        words = texts.words(chunk.column("text"), fold_case=True)
        windows, whole = words.windows(shingle_words), words.whole()
        sets = []
        for i, (start, end) in enumerate(zip(words.first[:-1], words.first[1:])):
            if end - start > shingle_words:
                sets.append(np.unique(windows[start:end - shingle_words + 1]))
            else:
                sets.append(whole[i:i + (end > start)])
        yield chunk, sets


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of (id, text): set size, set fingerprint, tree keys and minwise tokens.

    ``nodes`` has one key per tree; ``tokens`` one byte per minwise token.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, sets in shingle_sets(batch, shingle_words):
                sizes = np.array([len(s) for s in sets], np.int64)
                starts = np.r_[0, np.cumsum(sizes)]
                full, values = np.flatnonzero(sizes), np.concatenate([*sets, np.zeros(0, _U)])
                least = np.zeros((len(sets), TOKENS), _U)
                sums = np.zeros((len(sets), 2), _U)
                if len(full):
                    heads = starts[full]
                    for k, factor in enumerate(_FACTORS):
                        x = values * factor
                        least[full, k] = np.minimum.reduceat(x ^ (x >> _U(32)), heads)
                    sums[full, 0] = np.add.reduceat(texts.mix(values + _U(1)), heads)
                    sums[full, 1] = np.add.reduceat(texts.mix(values + _U(2)), heads)
                least = texts.mix(least)
                nodes = texts.mix(least[:, :TREES] + np.arange(TREES, dtype=_U)).view(np.int64)
                tokens = (least >> _U(56)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    chunk.column("id"), pa.array(sizes), pa.array(sums[:, 0].view(np.int64)),
                    pa.array(sums[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, nodes.size + 1, TREES, dtype=np.int32), nodes.ravel()),
                    pa.array([row.tobytes() for row in tokens], pa.binary())],
                    names=["id", "n", "code_1", "code_2", "nodes", "tokens"])

    return docs.mapInArrow(sign, "id bigint, n bigint, code_1 bigint, code_2 bigint, "
                                 "nodes array<bigint>, tokens binary")


def _branch(rows: DataFrame, level: int) -> DataFrame:
    """Children of the nodes in ``rows``: one per further token that a node selects."""
    picks = [F.pmod(F.xxhash64("node", F.lit(level * BRANCHES + k)), F.lit(TOKENS)).cast("int") + 1
             for k in range(BRANCHES)]
    children = F.array(*[F.xxhash64("node", pick, F.substring("tokens", pick, F.lit(1))) for pick in picks])
    return rows.select(F.explode(F.array_distinct(children)).alias("node"), "id", "tokens")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links within small nodes: as many as connect what is similar."""
    least = CANDIDATE * TOKENS
    for table, bounds in sorted_groups(batches, "node"):
        sizes = np.diff(bounds)
        some = np.flatnonzero(sizes > 1)
        if not len(some):
            continue
        ids = np.asarray(table.column("id"))
        column = table.column("tokens").combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        tokens = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, TOKENS)
        a, b = [], []
        twos = bounds[some[sizes[some] == 2]]
        near = twos[(tokens[twos] == tokens[twos + 1]).sum(1) >= least]
        a.append(ids[near])
        b.append(ids[near + 1])
        for node in some[sizes[some] > 2]:
            start, size = bounds[node], sizes[node]
            own, label = tokens[start:start + size], np.arange(size)
            for row in range(size - 1):
                like = np.flatnonzero((own[row + 1:] == own[row]).sum(1) >= least) + row + 1
                joined = np.unique(label[np.r_[row, like]])
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
                if row % 64 == 0 and not label.any():
                    break  # all are connected
            away = np.flatnonzero(label != np.arange(size))
            a.append(ids[start + away])
            b.append(ids[start + label[away]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))],
                                         names=["a", "b"])


def candidate_links(classes: DataFrame, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links (a, b) between classes (id, nodes, tokens) that some tree brings together."""
    rows = classes.select(F.explode("nodes").alias("node"), "id", "tokens")
    small, links = [], []
    for level in range(DEPTH + 1):
        large = stored(rows.groupBy("node").count().where(F.col("count") > node_rows).select("node"))
        if large.isEmpty():
            small.append(rows)
            break
        small.append(rows.join(large, "node", "left_anti"))
        rows = rows.join(large, "node", "left_semi")
        if level == DEPTH:
            # So many equal tokens leave no doubt that these are alike.
            hubs = rows.groupBy("node").agg(F.min("id").alias("b"))
            links.append(rows.join(hubs, "node").select(F.col("id").alias("a"), "b"))
        else:
            rows = stored(_branch(rows, level))
    for part in small:
        links.append(part.repartition("node").sortWithinPartitions("node", "id")
                     .mapInArrow(_compare, "a bigint, b bigint"))
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS,
                    node_rows: int = NODE_ROWS) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns per row of ``docs``: the id, ``n_shingles`` (set size),
    ``component_id`` (the smallest id that it can reach over links, its own
    included) and ``kept`` (whether it is that document).

    Texts that are null or without words are linked with nothing.  Rows that
    share an id are one document.  A row without an id is kept, with a null
    component.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = stored(signatures(docs, shingle_words))
    real = signed.where("id IS NOT NULL AND n > 0")
    code = ["code_1", "code_2", "n"]
    # Rows of a class have equal sets and so equal tokens.
    classes = stored(real.groupBy(*code).agg(
        F.min("id").alias("id"), F.first("nodes").alias("nodes"), F.first("tokens").alias("tokens")))
    groups = components(candidate_links(classes, node_rows))
    members = classes.select("id", "n").join(groups.withColumnRenamed("component", "grp"), "id")
    blocks = with_blocks(members).select("id", "blocks")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, sets in shingle_sets(batch, shingle_words):
                at = np.r_[0, np.cumsum([len(s) for s in sets])].astype(np.int32)
                items = np.concatenate([*sets, np.zeros(0, _U)]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("id"), chunk.column("blocks"), pa.ListArray.from_arrays(at, items)],
                    names=["id", "blocks", "items"])

    sets = docs.join(blocks, "id").select("id", "blocks", "text").mapInArrow(
        expand, "id bigint, blocks array<bigint>, items array<bigint>")
    links = exact_links(sets.select(F.explode("blocks").alias("block"), "id", "items"), percent)
    # Every row is tied to the class of its set, so that rows sharing an id count as one document.
    copies = real.join(classes.select(*code, F.col("id").alias("b")), code).select(F.col("id").alias("a"), "b")
    found = components(links.union(copies)).withColumnRenamed("component", "component_id")
    return signed.select("id", "n").join(found, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, without near duplicates of a document with a smaller id."""
    copies = near_duplicates(docs, id_col, text_col).where("NOT kept").select(F.col(id_col).alias("_copy")).distinct()
    return docs.join(copies, docs[id_col] == copies["_copy"], "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
