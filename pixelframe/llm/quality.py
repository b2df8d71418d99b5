"""Quality rules for documents, evaluated as a short-circuit cascade.

Each rule rejects some texts.  A bounded sample tells what a rule costs and how
much it rejects; rules then run in the order of rejection per cost, each only
on the texts that the rules before it have left.  The order changes the time
that the cascade takes, never its verdict.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm import text as texts
from pixelframe.sources.tables import read_table

#: Rows of the sample on which costs and rejections are estimated.
SAMPLE_ROWS = 500
REPEAT_WORDS = 3

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]] = True  # a lead byte counts as a letter


class Measures:
    """Counts over a slice of texts, each taken when a rule first asks for it."""

    def __init__(self, column: pa.Array):
        self.column = column

    @cached_property
    def words(self) -> texts.Words:
        return texts.words(self.column)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts()

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words."""
        data = self.words.data
        return self.words.per_text(((data & 0xC0) != 0x80) & ~((data == 0x20) | ((data >= 9) & (data <= 13))))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.words.per_text(_SYMBOLS[self.words.data])

    @cached_property
    def n_letters(self) -> np.ndarray:
        return self.words.per_text(_LETTERS[self.words.data])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines with a word, and how many of them equal an earlier one."""
        words, rows = self.words, len(self.column)
        starts, ends, owner = words.lines()
        full = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
        starts, ends, owner = starts[full], ends[full], owner[full]
        codes = texts.mix(words.span_codes(starts, ends) + owner.astype(np.uint64))
        _, first = np.unique(codes, return_index=True)
        total = np.bincount(owner, minlength=rows)
        return total, total - np.bincount(owner[first], minlength=rows)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words in windows of three words that the text has twice or more."""
        words = self.words
        at = np.flatnonzero(words.inside(REPEAT_WORDS))
        owner = words.text_of_word()
        codes = texts.mix(words.windows(REPEAT_WORDS)[at] + owner[at].astype(np.uint64))
        _, same, count = np.unique(codes, return_inverse=True, return_counts=True)
        again = at[count[same] > 1]
        covered = np.zeros(len(words.codes), bool)
        for k in range(REPEAT_WORDS):
            covered[again + k] = True
        return np.bincount(owner[covered], minlength=len(self.column))

    @cached_property
    def packed_share(self) -> np.ndarray:
        """Size after compression as a share of the size before it."""
        data, at = self.words.data, self.words.text_at
        return np.array([len(zlib.compress(data[a:b], 1)) / max(1, b - a) for a, b in zip(at[:-1], at[1:])])


#: A rule tells which of some texts to reject.
Rule = Callable[[Measures], np.ndarray]


def too_short(m: Measures) -> np.ndarray:
    return m.n_words < 50


def repetitive(m: Measures) -> np.ndarray:
    return 100 * m.n_repeat_words > 50 * m.n_words


def symbol_heavy(m: Measures) -> np.ndarray:
    return 10 * m.n_symbols > m.n_words


def odd_word_length(m: Measures) -> np.ndarray:
    """Mean word length outside 2 to 15: tables of digits, or text without spaces."""
    return (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words)


def few_letters(m: Measures) -> np.ndarray:
    return 2 * m.n_letters < m.word_chars


def repeated_lines(m: Measures) -> np.ndarray:
    total, again = m.lines
    return 2 * again > total


def incompressible_or_hollow(m: Measures) -> np.ndarray:
    """Random strings hardly shrink, filler text shrinks to almost nothing."""
    return (m.packed_share < 0.08) | ((m.packed_share > 0.85) & (m.n_words >= 50))


RULES: tuple[Rule, ...] = (too_short, repetitive, symbol_heavy, odd_word_length, few_letters,
                           repeated_lines, incompressible_or_hollow)


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
                  sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """``rules`` ordered by rejections per second on a sample of (text)."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch, "text"):
                texts.words(chunk.column("text"))  # shared by all rules
                spent, out = [], []
                for rule in rules:
                    fresh = Measures(chunk.column("text"))
                    fresh.words
                    began = time.perf_counter()
                    out.append(int(rule(fresh).sum()))
                    spent.append(time.perf_counter() - began)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(rules)), pa.int32()), pa.array(out, pa.int64()), pa.array(spent)],
                    names=["rule", "rejected", "seconds"])

    measured = (docs.select("text").limit(sample_rows)
                .mapInArrow(measure, "rule int, rejected bigint, seconds double")
                .groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("rate")).collect())
    rate = {row["rule"]: row["rate"] for row in measured}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -rate.get(i, 0)))


def run_cascade(column: pa.Array, rules: tuple[Rule, ...], measures: Measures | None = None) -> np.ndarray:
    """Which texts pass all rules; each rule sees only what the earlier ones left.

    ``measures`` of the whole column may be given if they exist already; they
    serve until half of the texts are gone.
    """
    left = np.arange(len(column))
    seen, at = measures or Measures(column), left
    for rule in rules:
        if not len(left):
            break
        if 2 * len(left) < len(at):
            seen, at = Measures(column.take(pa.array(left))), left
        rejected = np.zeros(len(column), bool)
        rejected[at[rule(seen)]] = True
        left = left[~rejected[left]]
    kept = np.zeros(len(column), bool)
    kept[left] = True
    return kept


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Measure every document and give the verdict of the rules.

    Returns per row: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too short or mostly
    repeated) and ``kept`` (no rule rejects it).  A null text counts as empty and
    is rejected as too short.  Ids may be null or repeated; each row is judged on
    its own.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    order = cascade_order(docs, rules, sample_rows)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch, "text"):
                m = Measures(chunk.column("text"))
                failed = too_short(m) | repetitive(m)
                kept = run_cascade(chunk.column("text"), order, m) & ~failed
                counts = [m.n_words, m.word_chars, m.n_symbols, m.lines[1], m.n_repeat_words]
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("id"), *(pa.array(c.astype(np.int64)) for c in counts),
                     pa.array(failed), pa.array(kept)],
                    names=["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept"])

    kind = dict(docs.dtypes)["id"]
    return docs.mapInArrow(
        judge, f"id {kind}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
               "n_repeat_words bigint, base_failed boolean, kept boolean").withColumnRenamed("id", id_col)


def passing(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
            sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs``, all columns, that no rule rejects; rules stop at the first rejection."""
    order = cascade_order(docs.select(F.col(text_col).alias("text")), rules, sample_rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch, text_col):
                yield chunk.filter(pa.array(run_cascade(chunk.column(text_col), order)))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict for every row of the ``documents`` table."""
    return quality(read_table(spark, tables_dir, "documents"))
