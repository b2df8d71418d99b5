"""Training documents that contain benchmark items, also edited or paraphrased ones.

Rare word n-grams of the test items are seeds: where a document has one, the
passage around it is aligned with the item word by word (Smith-Waterman), so
changed, missing and added words lower the score but don't hide the copy.  An
n-gram that many items share, such as a stock phrase of questions, isn't a seed
unless most of the item is like that.  This goes by the items alone, so what is
found in a document doesn't depend on the others; passages with too few of the
item's words to reach the score are left out beforehand.

The items are the small side.  They are sent to the tasks in blocks of bounded
size, so documents are never shuffled; a larger benchmark takes more passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm import text as texts
from pixelframe.sources.tables import read_table

SEED_WORDS = 3
#: Items that may share a seed; an item's rarer half of n-grams are seeds in any case.
SEED_ITEMS = 4
#: Bytes of item text sent to the tasks at once.
BLOCK_BYTES = 8 << 20
#: Share of an item's best possible alignment score that counts as a leak.
LEAK = 0.4
MATCH, MISMATCH, GAP = 2, -1, -1
#: Cells of the alignment rows that are computed together.
CELLS = 1 << 18


@dataclass
class Items:
    """A block of test items, as word fingerprints end to end."""

    ids: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    seeds: np.ndarray  #: sorted fingerprints of the items' rare n-grams
    seed_item: np.ndarray

    @classmethod
    def of(cls, ids: list[int], column: list[str]) -> "Items":
        words = texts.words(pa.array(column, pa.string()))
        inside = words.inside(SEED_WORDS)
        seeds, owner = words.windows(SEED_WORDS)[inside], words.text_of_word()[:len(inside)][inside]
        order = np.lexsort((owner, seeds))
        seeds, owner = seeds[order], owner[order]
        new = np.r_[True, (seeds[1:] != seeds[:-1]) | (owner[1:] != owner[:-1])][:len(seeds)]
        seeds, owner = seeds[new], owner[new]
        _, same, shared = np.unique(seeds, return_inverse=True, return_counts=True)
        shared = shared[same] if len(seeds) else shared
        order = np.lexsort((shared, owner))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        rare = (shared <= SEED_ITEMS) | (2 * rank < np.bincount(owner, minlength=1)[owner])
        return cls(np.array(ids, np.int64), words.codes, words.first, seeds[rare], owner[rare])

    def hits(self, words: texts.Words) -> tuple[np.ndarray, np.ndarray]:
        """Where documents have a seed: word position and number of the seed."""
        windows = np.where(words.inside(SEED_WORDS), words.windows(SEED_WORDS), np.uint64(0))
        low = np.searchsorted(self.seeds, windows)
        at = np.flatnonzero(self.seeds[np.minimum(low, len(self.seeds) - 1)] == windows)
        low, high = low[at], np.searchsorted(self.seeds, windows[at], "right")
        count = high - low
        return np.repeat(at, count), np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)


def align(passages: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each pair of rows, and the passage word after its end.

    Rows are word fingerprints, padded with 0 (passages) and 1 (items), which
    match nothing.
    """
    pairs, width = passages.shape
    slope = np.arange(width + 1) * GAP
    row = np.zeros((pairs, width + 1), np.int64)
    best, end = np.zeros(pairs, np.int64), np.zeros(pairs, np.int64)
    for k in range(items.shape[1]):
        same = np.where(passages == items[:, k:k + 1], MATCH, MISMATCH)
        new = np.maximum(row + GAP, 0)
        np.maximum(new[:, 1:], row[:, :-1] + same, out=new[:, 1:])
        row = np.maximum.accumulate(new - slope, axis=1) + slope  # words that only the passage has
        at = row.argmax(1)
        score = row[np.arange(pairs), at]
        end = np.where(score > best, at, end)
        best = np.maximum(best, score)
    return best, end


def _padded(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, fill: int, back: bool = False) -> np.ndarray:
    at = np.arange(max(1, int((ends - starts).max())))
    index = ends[:, None] - 1 - at if back else starts[:, None] + at
    full = at < (ends - starts)[:, None]
    return np.where(full, codes[np.where(full, index, 0)], np.uint64(fill))


def _shared(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """How many words of each item its passage has anywhere: no alignment matches more."""
    return sum((passages == items[:, k:k + 1]).any(1).astype(np.int64) for k in range(items.shape[1]))


def _leaks(words: texts.Words, items: Items, least: float) -> tuple[np.ndarray, ...]:
    """Text, item, score share, first and last + 1 word of each leaked passage."""
    at, seed = items.hits(words)
    item, owner = items.seed_item[seed], words.text_of_word()[at]
    order = np.lexsort((at, item, owner))
    at, item, owner = at[order], item[order], owner[order]
    sizes = np.diff(items.first)
    found: list[tuple[np.ndarray, ...]] = []
    if len(at):
        # Seeds of an item that are no further apart than it is long are one passage.
        new = np.r_[True, (owner[1:] != owner[:-1]) | (item[1:] != item[:-1]) | (at[1:] - at[:-1] > sizes[item[1:]])]
        heads = np.flatnonzero(new)
        tails = np.r_[heads[1:], len(at)] - 1
        owner, item = owner[heads], item[heads]
        starts = np.maximum(at[heads] - sizes[item], words.first[owner])
        ends = np.minimum(at[tails] + SEED_WORDS + sizes[item], words.first[owner + 1])
        while len(owner):
            rest: list[tuple[np.ndarray, ...]] = []
            order = np.argsort(ends - starts, kind="stable")
            cells = np.cumsum((ends - starts)[order]) // CELLS
            for part in np.split(order, np.flatnonzero(np.diff(cells)) + 1):
                a, b, own, text = starts[part], ends[part], item[part], owner[part]
                low, high = items.first[own], items.first[own + 1]
                passage, whole = _padded(words.codes, a, b, 0), _padded(items.codes, low, high, 1)
                able = _shared(passage, whole) / (high - low) >= least
                if not able.any():
                    continue
                a, b, own, text, low, high = (x[able] for x in (a, b, own, text, low, high))
                score, end = align(passage[able], whole[able])
                share = score / (MATCH * (high - low))
                leak = (share >= least) & (score >= MATCH * SEED_WORDS)  # a seed's worth at least
                if leak.any():
                    a, b, own, text, low, high = (x[leak] for x in (a, b, own, text, low, high))
                    end = a + end[leak]
                    # Aligned backwards from its end, the passage shows where it starts.
                    _, length = align(_padded(words.codes, a, end, 0, True), _padded(items.codes, low, high, 1, True))
                    found.append((text, own, share[leak], end - length, end))
                    # What lies before and after it may hold the item again.
                    rest += [(text, own, a, end - length), (text, own, end, b)]
            if not rest:
                break
            owner, item, starts, ends = (np.concatenate(x) for x in zip(*rest))
            left = ends - starts >= SEED_WORDS
            owner, item, starts, ends = owner[left], item[left], starts[left], ends[left]
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0), none, none
    return tuple(np.concatenate(x) for x in zip(*found))


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text", least: float = LEAK,
          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Passages of ``docs`` that hold an item of ``benchmark``.

    Returns a row per passage: the document's id, the item's id, ``score`` (share
    of the item's best possible score, at least ``least``), ``start`` and ``end``
    (words of the document).  Letter case doesn't count.  Null texts hold nothing;
    items under three words are too short to be recognised.  Repeated documents
    and items each give their own rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    kind = dict(docs.dtypes)["id"]
    schema = f"id {kind}, item bigint, score double, start bigint, end bigint"
    out = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark, item_col, item_text_col, block_bytes):
        out = out.union(_block_leaks(docs, block, least, schema))
    return out.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "score", "start", "end")


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Iterator[Items]:
    """The items in blocks of about ``block_bytes`` of text."""
    items = benchmark.select(F.col(item_col).cast("bigint").alias("item"), F.lower(text_col).alias("text")) \
        .where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-total // block_bytes)
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect()
        block = Items.of([-1 if r["item"] is None else r["item"] for r in rows], [r["text"] for r in rows])
        if len(block.seeds):
            yield block


def _block_leaks(docs: DataFrame, block: Items, least: float, schema: str) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch, "text"):
                words = texts.words(chunk.column("text"))
                owner, item, score, start, end = _leaks(words, sent.value, least)
                base = words.first[owner]
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("id").take(pa.array(owner)), pa.array(sent.value.ids[item]), pa.array(score),
                     pa.array(start - base), pa.array(end - base)], names=["id", "item", "score", "start", "end"])

    return docs.mapInArrow(search, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", least: float = LEAK, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no item of ``benchmark``.

    Each row is judged where it is read, whatever its id; nothing is shuffled.
    """
    columns = docs.columns
    rows = docs.select(F.struct("*").alias("row"), F.lower(text_col).alias("text"))
    for block in _blocks(benchmark, item_col, item_text_col, block_bytes):
        rows = rows.mapInArrow(_keeper(docs.sparkSession.sparkContext.broadcast(block), least), rows.schema)
    return rows.select(*[F.col("row")[c].alias(c) for c in columns])


def _keeper(sent, least: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch, "text"):
                clean = np.ones(chunk.num_rows, bool)
                clean[_leaks(texts.words(chunk.column("text")), sent.value, least)[0]] = False
                yield chunk.filter(pa.array(clean))
    return keep


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the ``documents`` table that hold an item of the ``benchmark`` table."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
