"""Secrets in documents, with weak candidates linked across the parts of a credential.

Clear cases are found on their own: assignments to secret names, cloud access
keys and long hexadecimal strings.  A user name, a short password, a random
looking string or a service address says little alone.  Such weak parts are
reported where complementary parts of a credential stand close together: an
identifier or an address with a secret, or a secret with either.

All work is built-in expressions: patterns run once over the texts, and only
the positions of what they find are shuffled.  Parts are joined by interval: a
scope of ``scope`` characters is cut into bins, each bin knows its first and last
part of a kind, and a part looks into its own and the two neighbouring bins, so
a text with many parts never yields their pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm.groups import stored
from pixelframe.sources.tables import read_table

#: Characters between the starts of parts that may belong together.
SCOPE = 200


@dataclass(frozen=True)
class Kind:
    """A pattern; matches whose ``group`` is shorter than ``least`` characters don't count."""

    name: str
    pattern: str
    least: int
    role: str  #: what the match can be in a credential
    group: int = 0
    clear: bool = False  #: reported on its own
    mixed: bool = False  #: counts only with a digit, a capital and a small letter


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         8, "secret", 2, True),
    # Runs are taken whole, so the least length can stand in the pattern.
    Kind("access", r"AKIA[A-Z0-9]{12,}", 16, "identifier", 0, True),
    Kind("hex", r"[0-9a-f]{32,}", 32, "secret", 0, True),
    Kind("user", r"""(?i)\b(user|username|login|client_id|access_key_id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@=-]+)""",
         3, "identifier", 2),
    Kind("short", r"""(?i)\b(pass|pwd|pin|password|secret|token)["']?\x20*[:=]\x20*["']?([^\s"',;]{4,})""",
         4, "secret", 2),
    # A run is read once, and what it is made of is tested afterwards: a look ahead from each place in it takes too long.
    Kind("random", r"[A-Za-z0-9+/]{20,}", 20, "secret", mixed=True),
    Kind("endpoint", r"""(?i)\b(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|ftp)://[^\s"'<>]+""",
         8, "endpoint"),
)
ROLES = ("identifier", "secret", "endpoint")
#: Which roles make a part of each role more than a weak candidate.
COMPLEMENTS = {"identifier": ("secret",), "secret": ("identifier", "endpoint"), "endpoint": ("secret",)}


def _found(kind: Kind) -> Column:
    """Matches of a kind: characters before each (since the last one), its length, and whether it counts."""
    pattern = F.lit(kind.pattern)
    gaps = F.transform(F.split("text", kind.pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length)
    tested = F.transform(F.regexp_extract_all("text", pattern, F.lit(kind.group)), lambda match: F.when(
        match.rlike("[0-9]") & match.rlike("[A-Z]") & match.rlike("[a-z]") if kind.mixed else F.lit(True), F.length(match))
        .otherwise(0))
    zipped = F.arrays_zip(F.slice(gaps, 1, F.size(sizes)).alias("gap"), sizes.alias("size"), tested.alias("tested"))
    return F.when(F.col("text").rlike(kind.pattern), zipped)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Spans of secrets in every text.

    Returns per row: the id, and ``spans``, an array of (start, rank, kind, end,
    clear) in order; positions are code points, the end exclusive, and ``rank`` is
    the kind's place in KINDS.  Weak parts that overlap a clear span are left out.
    A null text is empty.  Rows are scanned one by one, whatever their ids.
    """
    text = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Written once: the row numbers stay the same, and the patterns don't run again.
    scanned = stored(text.select(F.monotonically_increasing_id().alias("row"), "id",
                                 *[_found(kind).alias(kind.name) for kind in KINDS]))
    each = None
    for rank, kind in enumerate(KINDS):
        one = scanned.where(F.col(kind.name).isNotNull()).select(
            "row", F.lit(rank).alias("rank"), F.posexplode(kind.name).alias("at", "m"))
        each = one if each is None else each.union(one)
    clear = F.array(*[F.lit(k.clear) for k in KINDS])
    least = F.array(*[F.lit(k.least) for k in KINDS])
    role = F.array(*[F.lit(k.role) for k in KINDS])
    parts = each.selectExpr(
        "row", "rank", "m.size AS size", "m.tested AS tested",
        "sum(m.gap + m.size) OVER (PARTITION BY row, rank ORDER BY at) AS end").where(
        F.col("tested") >= F.get(least, F.col("rank"))).select(
        "row", "rank", (F.col("end") - F.col("size")).alias("start"), "end",
        F.get(clear, F.col("rank")).alias("clear"), F.get(role, F.col("rank")).alias("role"))
    parts = parts.selectExpr(
        "*", "max(CASE WHEN clear THEN end END) OVER (PARTITION BY row ORDER BY start, end, rank "
             "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clear_end",
        "min(CASE WHEN clear THEN start END) OVER (PARTITION BY row ORDER BY start, end, rank "
        "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS clear_start").where(
        "clear OR NOT (coalesce(clear_end > start, false) OR coalesce(clear_start < end, false))")
    parts = stored(parts.select("row", "rank", "start", "end", "clear", "role",
                                F.floor(F.col("start") / scope).alias("bin")))

    bins = parts.groupBy("row", "bin").agg(*[f(F.when(F.col("role") == r, F.col("start"))).alias(f"{name}_{r}")
                                             for r in ROLES for name, f in (("first", F.min), ("last", F.max))])
    weak = parts.where("NOT clear").withColumn("own", F.col("bin")).withColumn(
        "bin", F.explode(F.array(F.col("own") - 1, F.col("own"), F.col("own") + 1)))
    near = F.lit(False)
    for own, others in COMPLEMENTS.items():
        for other in others:
            close = (F.when(F.col("bin") < F.col("own"), F.col("start") - F.col(f"last_{other}"))
                     .when(F.col("bin") > F.col("own"), F.col(f"first_{other}") - F.col("start"))
                     .otherwise(F.col(f"first_{other}") * 0))
            near = near | ((F.col("role") == own) & F.coalesce(close <= scope, F.lit(False)))
    linked = weak.join(bins, ["row", "bin"]).where(near).select("row", "rank", "start", "end", "clear").distinct()

    names = F.array(*[F.lit(k.name) for k in KINDS])
    spans = parts.where("clear").select("row", "rank", "start", "end", "clear").union(linked).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "rank", F.get(names, F.col("rank")).alias("kind"), "end", "clear")))
        .alias("spans"))
    return scanned.select("row", "id").join(spans, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every row of the ``documents`` table: counts, a digest of the clear spans, all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *[_count(k.name).alias(f"n_{k.name}") for k in KINDS if k.clear],
                        F.sha2(_listed(F.filter("spans", lambda s: s["clear"])), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
