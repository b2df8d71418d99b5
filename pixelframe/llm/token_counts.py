"""Token totals per source, language and tokenizer version, kept up to date by deltas.

A change to the corpus is a signed count: an insert adds a document's tokens, a
delete subtracts them, and a revised count is both.  Batches of changes are
summed before they are written, so the rollup stays small, and totals are the
sum over all committed batches.  A batch that is applied again changes nothing.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm import byte_pairs
from pixelframe.llm.groups import stored
from pixelframe.session import shared_dir
from pixelframe.sources.folders import committed
from pixelframe.sources.tables import read_table

KEYS = ["source", "lang", "tokenizer_version"]
MEASURES = ["documents", "tokens"]
_SCHEMA = "source string, lang string, tokenizer_version string, documents bigint, tokens bigint"


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add documents, from their KEYS and ``tokens``."""
    return counts.select(*KEYS, F.lit(1).cast("bigint").alias("documents"),
                         F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take documents away again, from what was counted for them."""
    return inserted(counts).withColumns({m: -F.col(m) for m in MEASURES})


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace old counts, also where the keys have changed."""
    return deleted(old).unionByName(inserted(new))


def apply_batch(rollup: str, batch: int, changes: DataFrame) -> bool:
    """Commit a batch of changes to the rollup in folder ``rollup``, once.

    Each attempt writes a folder of its own, complete when Spark has marked it, and
    readers take one complete attempt per batch: a batch that is repeated, after a
    failure or at the same time, counts once.  Returns whether it was written now.
    """
    if batch in committed(changes.sparkSession, rollup, "_SUCCESS"):
        return False
    sums = changes.groupBy(*KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])
    sums.where("documents <> 0 OR tokens <> 0").write.parquet(
        posixpath.join(rollup, f"batch={batch}", uuid.uuid4().hex))
    return True


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version; null keys are groups too."""
    paths = list(committed(spark, rollup, "_SUCCESS").values())
    deltas = spark.read.schema(_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], _SCHEMA)
    return deltas.groupBy(*KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES]).where("documents <> 0 OR tokens <> 0")


def count_tokens(docs: DataFrame, version: str, text_col: str = "text", rank_path: str | None = None) -> DataFrame:
    """Per document: source, lang, tokenizer_version, ``tokens``, and ``bytes`` of text.

    A null text counts as a document without tokens.
    """
    keys = F.struct("source", "lang", F.coalesce(F.octet_length(text_col), F.lit(0)).alias("bytes"))
    counted = byte_pairs.encode(docs.select(keys.alias("doc_id"), F.col(text_col).alias("text")), rank_path=rank_path)
    return counted.select("doc_id.source", "doc_id.lang", F.lit(version).alias("tokenizer_version"),
                          F.col("n_tokens").alias("tokens"), "doc_id.bytes")


def document_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of the ``documents`` table.

    Documents enter the rollup when they arrive, with an estimate of a token per
    four bytes; the exact counts revise it in a second batch.
    """
    rollup = shared_dir(spark, "token-totals", unique=True)
    exact = stored(count_tokens(read_table(spark, tables_dir, "documents"), "byte_bpe_multi_50k"))
    estimate = exact.select("source", "lang", F.lit("estimate").alias("tokenizer_version"),
                            F.ceil(F.col("bytes") / 4).alias("tokens"))
    apply_batch(rollup, 0, inserted(estimate))
    apply_batch(rollup, 1, revised(estimate, exact))
    return totals(spark, rollup)
