"""Secret scans that link the parts of a credential."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mlweave.llm.common import stored


@dataclass(frozen=True)
class Part:
    """A pattern for one part of a credential.

    `value` is the group that must match `wanted`.  Weak parts are reported
    only beside a part of another role that completes them.
    """

    kind: str
    role: str
    pattern: str
    value: int = 0
    wanted: str = "^"
    weak: bool = False


ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
PARTS = (
    Part("assign", "secret", rf"((?i:password|passwd|secret|token|api_?key)){ASSIGNED}([A-Za-z0-9+/_.=-]+)", 2, "^.{12}"),
    Part("access", "identifier", r"AKIA[A-Z0-9]+", wanted="^.{18}"),
    Part("hex", "secret", r"[0-9a-f]{16,}"),
    Part("account", "identifier", rf"(?i:user(?:_?name|_?id)?|login|account|client_?id|key_?id){ASSIGNED}[A-Za-z0-9._@-]{{3,}}", weak=True),
    Part("opaque", "secret", r"[A-Za-z0-9+/_=-]{32,}+", wanted=r"^(?=[^0-9]*[0-9])(?=[^A-Z]*[A-Z])[^a-z]*[a-z]", weak=True),
    Part("endpoint", "endpoint", r"""(?:https?|ftp|jdbc:[a-z]{2,12}|postgres(?:ql)?|mysql|mongodb|redis|amqp|smtp)://[^\x00-\x20"'<>]+""", weak=True),
)
#: Roles that complete a weak part of the role.
COMPLETED_BY = {"identifier": ("secret",), "secret": ("identifier", "endpoint"), "endpoint": ("secret",)}


def _matches(part: Part) -> Column:
    """All matches of a part in `text`, left to right: characters since the one
    before, length, and whether the value qualifies."""
    pattern = F.lit(part.pattern)
    found = F.arrays_zip(F.split("text", part.pattern, -1).alias("gap"),
                         F.regexp_extract_all("text", pattern, F.lit(0)).alias("all"),
                         F.regexp_extract_all("text", pattern, F.lit(part.value)).alias("value"))
    spans = F.transform(F.filter(found, lambda m: m["all"].isNotNull()), lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.length(m["all"]).alias("length"),
        m["value"].rlike(part.wanted).alias("good")))
    return F.when(F.col("text").rlike(part.pattern), spans)


def find_secrets(docs: DataFrame, parts: tuple[Part, ...] = PARTS, scope: int = 200) -> DataFrame:
    """One row per document: `doc_id` and `spans`, an array of (start, rank,
    kind, end) in code points, end exclusive, sorted by start and by the order
    of `parts`.

    A weak part is reported if a part that completes it lies within `scope`
    characters.  The interval join runs over cells of that width: witnesses
    are reduced to the first start and last end per cell, which decides as
    exactly as all pairs would, so crowded texts don't multiply.  Null and
    empty texts have no spans; repeated rows each get their own result.
    """
    hits = F.array(*[F.struct(F.lit(rank).alias("rank"), _matches(p).alias("matches")) for rank, p in enumerate(parts)])
    rows = stored(docs.select("doc_id", "text")
                  .select("doc_id", F.filter(hits, lambda h: h["matches"].isNotNull()).alias("hits"))
                  .withColumn("row", F.monotonically_increasing_id()))
    kind, role, weak = (F.array(*[F.lit(getattr(p, name)) for p in parts])[F.col("rank")] for name in ("kind", "role", "weak"))
    so_far = Window.partitionBy("row", "rank").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    spans = stored(
        rows.select("row", F.inline("hits")).select("row", "rank", F.posexplode("matches").alias("pos", "m"))
        .withColumn("end", F.sum(F.col("m.gap") + F.col("m.length")).over(so_far))
        .where("m.good")
        .select("row", "rank", kind.alias("kind"), role.alias("role"), weak.alias("weak"),
                (F.col("end") - F.col("m.length")).alias("start"), "end"))
    cells = lambda low, high: F.explode(F.sequence(F.floor(low / scope), F.floor(high / scope)))
    witness = (spans.withColumn("cell", cells(F.col("start"), F.col("end")))
               .groupBy("row", "cell", F.col("role").alias("other"))
               .agg(F.min("start").alias("first"), F.max("end").alias("last")))
    completed = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x))
                               for pair in COMPLETED_BY.items() for x in pair])
    linked = (spans.where("weak").withColumn("cell", cells(F.greatest(F.col("start") - scope, F.lit(0)), F.col("end") + scope))
              .join(witness, ["row", "cell"])
              .where(F.array_contains(completed[F.col("role")], F.col("other"))
                     & (F.col("first") - F.col("end") <= scope) & (F.col("start") - F.col("last") <= scope))
              .select("row", "rank", "kind", "start", "end").distinct())
    report = (spans.where("not weak").select("row", "rank", "kind", "start", "end").union(linked)
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("spans")))
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return rows.join(report, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def span_list(spans: Column) -> Column:
    """`kind:start:end`, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
