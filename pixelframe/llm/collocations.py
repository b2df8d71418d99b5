"""Phrases whose words stand together more often than their parts would by chance.

Every word begins a suffix, the words from it to the end of its piece of text.
Suffixes are routed over the cluster by their leading words, so all that begin
alike meet in one task.  There a multikey three-way quicksort splits pointers to
them word by word: the pointers equal to the pivot are the occurrences of one
more phrase, and a part with fewer occurrences than asked for is given up.

A phrase can't be more frequent than its words.  So words are counted first, and
suffixes end before the first rare one if the list of frequent words is small
enough to be sent to the tasks; otherwise they travel whole.  Leading words that
begin too many suffixes for one task are routed by one more word, and their own
count is summed over tasks; these are told from every 16th slice of text, which
decides where work is done, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelframe.llm import text as texts
from pixelframe.llm.groups import stored
from pixelframe.sources.tables import read_table

MAX_WORDS = 5
LEAST = 100
TOP = 2000
#: Frequent words that are sent to the tasks, 8 bytes each.
KNOWN_WORDS = 4_000_000
#: Suffixes that a task sorts at once, on average.
BUCKET_SUFFIXES = 1_000_000
#: Suffixes and different words that a task holds before it hands them on.
HELD_SUFFIXES, HELD_WORDS = 2_000_000, 500_000
#: Every so many slices of text are looked at for leading words that begin too many suffixes.
SAMPLED = 16
#: Share of a task's sampled words from which leading words are reported.
HOT_SHARE = 0.0005

_U = np.uint64
_BREAK, _GAP = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_GAP[list(b" \t")] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


class _Words:
    """Words of some texts in order, and how many follow each in its piece of text."""

    def __init__(self, column: pa.Array):
        data, at = texts.buffers(column)
        self.data = _FOLD[data]
        breaks = _BREAK[data]
        inner = np.r_[False, ~(breaks | _GAP[data]), False]
        cut = np.zeros(len(data) + 1, bool)
        cut[at] = True  # texts lie end to end
        self.starts = np.flatnonzero(inner[1:] & (~inner[:-1] | cut))
        self.ends = np.flatnonzero(inner[:-1] & (~inner[1:] | cut))
        self.codes = texts.Texts(self.data, at).span_codes(self.starts, self.ends)
        self.codes[self.codes == 0] = 1
        piece = np.cumsum(breaks)[self.starts] + np.searchsorted(at, self.starts, "right") if len(data) else self.starts
        n = len(piece)
        self.follows = np.r_[piece[1:] == piece[:-1], False] if n else np.zeros(0, bool)

    def suffixes(self, words: np.ndarray) -> np.ndarray:
        """For each word the next MAX_WORDS values of ``words`` (0: none), which end with the piece or at a 0."""
        out = np.zeros((MAX_WORDS, len(words)), words.dtype)
        out[0] = words
        for k in range(1, MAX_WORDS):
            open_end = self.follows[k - 1:len(words) - 1] & (out[k - 1, :len(words) - k] > 0)
            out[k, :len(words) - k] = np.where(open_end, words[k:], 0)
        return out


def _lead_codes(suffixes: np.ndarray) -> np.ndarray:
    """Fingerprints of the first 1, 2, ... words of suffixes (rows: words; as word codes)."""
    out = suffixes.astype(_U)
    for k in range(1, MAX_WORDS):
        out[k] = texts.mix(out[k - 1] * _U(3) + out[k])
    return out


def _by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Words]]:
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            for chunk in texts.chunks(batch.filter(pc.equal(batch.column("lang"), lang)), "text"):
                yield lang, _Words(chunk.column("text"))


_COUNTS = "lang string, depth int, code bigint, word binary, n bigint"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (depth 1), of all words (depth 0), and of common leading words in a sample."""
    counts: dict[str, dict[int, int]] = {}
    spelled: dict[int, bytes] = {}
    leads: dict[str, list[np.ndarray]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, count in counts.items():
            yield _batch(lang, 1, list(count), [spelled[code] for code in count], list(count.values()))
            yield _batch(lang, 0, [0], [None], [sum(count.values())])
        counts.clear()
        spelled.clear()

    def _batch(lang: str, depth: int, codes, words, n) -> pa.RecordBatch:
        codes = np.array(codes, _U).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(codes), pa.string()), pa.array(np.full(len(codes), depth, np.int32)), pa.array(codes),
             pa.array(words, pa.binary()), pa.array(n, pa.int64())], names=["lang", "depth", "code", "word", "n"])

    for number, (lang, words) in enumerate(_by_lang(batches)):
        codes, first, n = np.unique(words.codes, return_index=True, return_counts=True)
        count, data = counts.setdefault(lang, {}), words.data
        for code, a, b, k in zip(codes.tolist(), words.starts[first].tolist(), words.ends[first].tolist(), n.tolist()):
            if code in count:
                count[code] += k
            else:
                count[code] = k
                if code not in spelled:
                    spelled[code] = data[a:b].tobytes()
        if number % SAMPLED == 0:
            leads.setdefault(lang, []).append(_lead_codes(words.suffixes(words.codes))[1:-1])
        if len(spelled) > HELD_WORDS:
            yield from rows()
    yield from rows()
    for lang, parts in leads.items():
        for depth, lead in enumerate(np.concatenate(parts, axis=1), 2):
            codes, n = np.unique(lead, return_counts=True)
            hot = n > max(1, HOT_SHARE * len(lead))
            yield _batch(lang, depth, codes[hot], [None] * int(hot.sum()), n[hot] * SAMPLED)


def frequent_phrases(words: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Phrases of two words and more that begin ``least`` suffixes: a suffix, the number of words, the count.

    ``words`` has a row per place in the suffix and a column per suffix (0: none),
    ``counts`` how often each suffix occurs.
    """
    waiting = [(np.arange(words.shape[1]), 0)]
    while waiting:
        at, depth = waiting.pop()
        keys = words[depth, at]
        pivot = keys[len(keys) // 2]
        for part in (at[keys < pivot], at[keys > pivot]):
            if len(part) and counts[part].sum() >= least:
                waiting.append((part, depth))
        if pivot:
            same = at[keys == pivot]
            total = int(counts[same].sum())
            if total >= least:
                if depth:
                    yield int(same[0]), depth + 1, total
                if depth + 1 < len(words):
                    waiting.append((same, depth + 1))


def phrase_counts(docs: DataFrame, least: int = LEAST, known_words: int = KNOWN_WORDS,
                  bucket_suffixes: int = BUCKET_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Count the phrases and words of (lang, text) that occur ``least`` times in a language.

    Returns the counts (lang, words, n), where ``words`` are fingerprints, and the
    words themselves (lang, depth, code, word, n) with each language's total at
    depth 0.
    """
    sc = docs.sparkSession.sparkContext
    words = stored(docs.mapInArrow(_count_words, _COUNTS).groupBy("lang", "depth", "code", "word").agg(F.sum("n").alias("n"))
                   .where((F.col("n") >= F.when(F.col("depth") == 1, least).otherwise(0))
                          & ((F.col("depth") < 2) | (F.col("n") >= bucket_suffixes / 2))))
    frequent = words.where("depth = 1").select("code").distinct()
    known = None
    if frequent.count() <= known_words:
        known = np.sort(np.asarray(frequent.toArrow().column("code")).view(_U))
    total = words.where("depth = 0").agg(F.sum("n")).first()[0] or 0
    # No more than a few thousand of each depth can have the share that is reported.
    hot = np.sort(np.asarray(words.where("depth > 1").select("code").distinct().toArrow().column("code")).view(_U))
    buckets = 1 + total // bucket_suffixes
    sent = sc.broadcast((known, hot))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hot = sent.value
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        size = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                suffixes = np.concatenate([p[0] for p in parts], axis=1)
                bucket, code = np.concatenate([p[1] for p in parts], axis=1)
                # In order of the bucket, and equal suffixes of a bucket together.
                order = np.argsort((bucket << _U(40)) + (code >> _U(24)))
                suffixes, bucket = suffixes[:, order], bucket[order]
                new = np.r_[True, (suffixes[:, 1:] != suffixes[:, :-1]).any(0)]
                heads = np.flatnonzero(new)
                n = np.diff(np.r_[heads, len(order)]).astype(np.uint32)
                suffixes, bucket = suffixes[:, heads], bucket[heads]
                cuts = np.r_[0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(bucket)].tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * (len(cuts) - 1), pa.string()), pa.array(bucket[cuts[:-1]].view(np.int64)),
                     pa.array([suffixes[:, a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                     pa.array([n[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    names=["lang", "bucket", "suffixes", "counts"])
            held.clear()

        for lang, found in _by_lang(batches):
            values = found.codes
            if known is not None:
                at = np.minimum(np.searchsorted(known, values), max(0, len(known) - 1))
                values = np.where(known[at] == values, at + 1, 0).astype(np.uint32) if len(known) \
                    else np.zeros(len(values), np.uint32)
            suffixes = found.suffixes(values)
            two = suffixes[1] > 0
            if not two.any():
                continue
            suffixes = suffixes[:, two]
            lead = _lead_codes(found.suffixes(found.codes)[:, two])
            routed = lead[1].copy()
            if len(hot):
                for k in range(2, MAX_WORDS):
                    split = (routed == lead[k - 1]) & (suffixes[k] > 0)
                    split[split] = np.isin(lead[k - 1, split], hot)
                    routed[split] = lead[k, split]
            own = suffixes[0].astype(_U)
            for row in suffixes[1:]:
                own = texts.mix(own * _U(5) + row)
            held.setdefault(lang, []).append((suffixes, np.stack([routed % _U(buckets), own])))
            size += suffixes.shape[1]
            if size > HELD_SUFFIXES:
                yield from rows()
                size = 0
        yield from rows()

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hot = sent.value
        kind = np.uint32 if known is not None else _U

        def counted(lang: str, parts: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
            suffixes = np.concatenate([np.frombuffer(s, kind).reshape(MAX_WORDS, -1) for s, _ in parts], axis=1)
            counts = np.concatenate([np.frombuffer(n, np.uint32) for _, n in parts]).astype(np.int64)
            found = list(frequent_phrases(suffixes, counts, least))

            def codes(at: np.ndarray) -> np.ndarray:
                own = suffixes[:, at]
                return own if known is None else np.where(own > 0, known[np.maximum(own, 1) - 1], _U(0))

            if len(hot):  # their suffixes are spread: each task reports its part, however small
                lead = _lead_codes(codes(np.arange(suffixes.shape[1])))
                found = [row for row in found if row[1] == MAX_WORDS or not np.isin(lead[row[1] - 1, row[0]], hot)]
                for depth in range(2, MAX_WORDS):
                    own = np.flatnonzero((suffixes[depth - 1] > 0) & np.isin(lead[depth - 1], hot))
                    _, first, same = np.unique(lead[depth - 1, own], return_index=True, return_inverse=True)
                    n = np.bincount(same, counts[own], len(first)).astype(np.int64)
                    found += zip(own[first].tolist(), [depth] * len(first), n.tolist())
            at, sizes, n = np.array(found, np.int64).reshape(-1, 3).T
            values = codes(at).T[np.arange(MAX_WORDS) < sizes[:, None]].view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()),
                 pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values), pa.array(n)],
                names=["lang", "words", "n"])

        now, parts = None, []
        for batch in batches:
            for lang, bucket, *part in zip(*(column.to_pylist() for column in batch.columns)):
                if parts and now != (lang, bucket):
                    yield counted(now[0], parts)
                    parts = []
                now = lang, bucket
                parts.append(part)
        if parts:
            yield counted(now[0], parts)

    routed = docs.mapInArrow(route, "lang string, bucket bigint, suffixes binary, counts binary")
    phrases = (routed.repartition("lang", "bucket").sortWithinPartitions("lang", "bucket")
               .mapInArrow(sort, "lang string, words array<bigint>, n bigint")
               .groupBy("lang", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return phrases.union(words.where("depth = 1").select("lang", F.array("code"), "n")), words


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST,
                 top: int = TOP, **limits: int) -> DataFrame:
    """The ``top`` phrases of each language by how much closer their words stand than by chance.

    Letters A-Z count as a-z.  Phrases have two to five words and don't reach over
    ``. , ; : ! ?`` or line ends.  A phrase found ``a`` times, at least ``least``,
    is cut into a first part found ``l`` times and a rest found ``r`` times; with
    ``n`` words in the language its ``score`` is floor(1000 * a * n / (l * r)) for
    the cut that gives the least, the earliest of equal ones.  Phrases that only
    occur within a longer one are left out.

    Returns lang, rank, phrase, a, l, r, n and score; ties go by ``a``, then the
    phrase.  A null language is ``und``, a null text is empty, repeated rows count
    each time.  ``limits`` are those of ``phrase_counts``.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts, words = phrase_counts(docs, least, **limits)
    counts = stored(counts)
    phrases = counts.where("size(words) > 1")
    longer = phrases.where("size(words) > 2").select("lang", "n", F.explode(F.array(
        F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"))
    phrases = phrases.join(longer.distinct(), ["lang", "words", "n"], "left_anti")

    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("slice(words, 1, k)"), "right": F.expr("slice(words, k + 1, size(words) - k)")})
    total = words.where("depth = 0").select("lang", F.col("n").alias("total"))
    cuts = (cuts.join(counts.select("lang", F.col("words").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("words").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .join(total, "lang"))
    # Products may pass 64 bits; decimals of scale 0 are exact.
    score = F.expr("CAST(1000 * a AS DECIMAL(19, 0)) * CAST(total AS DECIMAL(18, 0)) "
                   "div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(18, 0)))")
    scored = cuts.groupBy("lang", "words", "a", "total").agg(
        F.min(F.struct(score.cast("bigint").alias("score"), "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "words", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    scored = stored(scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top).drop("rank"))
    spelled = (scored.select("lang", "words", F.posexplode("words").alias("at", "code"))
               .join(words.where("depth = 1").select("lang", "code", F.decode("word", "UTF-8").alias("word")), ["lang", "code"])
               .groupBy("lang", "words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("all")))
    named = scored.join(spelled, ["lang", "words"]).withColumn(
        "phrase", F.array_join(F.transform("all", lambda w: w["word"]), " "))
    rank = F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("bigint")
    return named.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language in the ``documents`` table."""
    return collocations(read_table(spark, tables_dir, "documents"))
