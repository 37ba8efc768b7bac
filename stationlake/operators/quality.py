"""Data-quality audits of stored observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.cleaning import is_missing, null_marker
from stationlake.schemas import MEASURE_COLUMNS, MISSING_MARKER


def _unpivot(df: DataFrame, ids: list[str], groups: dict[str, list], names: list[str],
             label: str) -> DataFrame:
    """Rows of ``df`` to one row per group: ids, label, then the group's values."""
    structs = [
        F.struct(F.lit(g).alias(label), *[v.alias(n) for v, n in zip(vals, names)])
        for g, vals in groups.items()
    ]
    exploded = df.select(*ids, F.explode(F.array(*structs)).alias("u"))
    return exploded.select(*ids, *[F.col(f"u.{c}").alias(c) for c in [label, *names]])


def sentinel_audit(obs: DataFrame, columns=MEASURE_COLUMNS, marker: int = MISSING_MARKER) -> DataFrame:
    """Per column: rows holding the marker, NULL rows and all rows; one scan."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in columns:
        aggs.append(F.count(F.when(F.col(c) == F.lit(marker), 1)).alias(f"s_{c}"))
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}"))
    one = obs.agg(*aggs)
    groups = {c: [F.col(f"s_{c}"), F.col(f"n_{c}"), F.col("total_rows")] for c in columns}
    return _unpivot(one, [], groups, ["sentinel_rows", "null_rows", "total_rows"], "column_name")


def missing_profile(obs: DataFrame, columns=MEASURE_COLUMNS, marker: int = MISSING_MARKER) -> DataFrame:
    """Per sid and column: rows, rows missing (NULL or marker) and their share."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(F.when(is_missing(c, marker), 1)).alias(f"m_{c}") for c in columns]
    per = obs.groupBy("sid").agg(*aggs)
    groups = {c: [F.col("rows"), F.col(f"m_{c}")] for c in columns}
    long = _unpivot(per, ["sid"], groups, ["rows", "missing"], "column_name")
    return long.withColumn("missing_share", F.col("missing") / F.col("rows"))


# Physical consistency rules: name, condition, first operand, second operand.
def _rules():
    c = {n: null_marker(n) for n in ["txk", "tnk", "tmk", "upm", "rsk", "sdk", "nm", "fx", "fm"]}
    return [
        ("max_below_min", c["txk"] < c["tnk"], c["txk"], c["tnk"]),
        ("mean_outside_range", (c["tmk"] < F.when(c["txk"].isNotNull(), c["tnk"])) | (c["tmk"] > F.when(c["tnk"].isNotNull(), c["txk"])), c["tmk"], c["tnk"]),
        ("humidity_range", (c["upm"] < 0) | (c["upm"] > 100), c["upm"], None),
        ("negative_precipitation", c["rsk"] < 0, c["rsk"], None),
        ("negative_sunshine", (c["sdk"] < 0) | (c["sdk"] > 24), c["sdk"], None),
        ("cloud_range", (c["nm"] < 0) | (c["nm"] > 8), c["nm"], None),
        ("gust_below_mean", c["fx"] < c["fm"], c["fx"], c["fm"]),
    ]


def range_violations(obs: DataFrame) -> DataFrame:
    """One row per observation row and broken rule; a rule with a NULL operand
    (after the marker becomes NULL) does not fire."""
    hits = []
    fires = F.lit(False)
    for name, cond, a, b in _rules():
        fires = fires | F.coalesce(cond, F.lit(False))
        hits.append(F.when(F.coalesce(cond, F.lit(False)), F.struct(
            F.lit(name).alias("rule"),
            a.cast("double").alias("value_a"),
            (b.cast("double") if b is not None else F.lit(None).cast("double")).alias("value_b"),
        )))
    # rows breaking no rule (nearly all) are dropped before any struct is built
    fired = obs.where(fires).select("sid", "date", F.explode(
        F.filter(F.array(*hits), lambda x: x.isNotNull())
    ).alias("h"))
    return fired.select("sid", "date", "h.rule", "h.value_a", "h.value_b")


def quality_levels(obs: DataFrame, groups=("qn_3", "qn_4"), marker: int = MISSING_MARKER) -> DataFrame:
    """Rows per sid, quality-code group and level (NULL, incl. the marker, is a level)."""
    pairs = F.array(*[
        F.struct(F.lit(g).alias("code_group"), null_marker(g, marker).alias("level")) for g in groups
    ])
    long = obs.select("sid", F.explode(pairs).alias("p")).select("sid", "p.code_group", "p.level")
    return long.groupBy("sid", "code_group", "level").agg(F.count(F.lit(1)).alias("rows"))


def _digest(columns) -> list:
    """128 bits that tell different rows apart, as two longs. Hashes skip NULLs, so which
    columns are NULL is hashed as well."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(nulls, *columns).alias("d1"), F.xxhash64(*reversed(columns), nulls).alias("d2")]


def duplicate_keys(obs: DataFrame, marker: int = MISSING_MARKER) -> DataFrame:
    """Station-days stored more than once: rows, distinct rows, whether they conflict,
    and the range of their tmk values.

    Rows are compared by a digest of their measures within the station-day, so whole rows
    never move, however many days are stored twice. Both aggregates start where the rows
    lie, and no per-key lists are collected.
    """
    tmk = null_marker("tmk", marker) + F.lit(0.0)  # a negative zero counts, and shows, as zero
    rows = obs.select("sid", "date", *_digest(MEASURE_COLUMNS), tmk.alias("tmk"))
    distinct_rows = rows.groupBy("sid", "date", "d1", "d2").agg(F.count(F.lit(1)).alias("n"), F.first("tmk").alias("tmk"))
    per_key = distinct_rows.groupBy("sid", "date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("tmk").alias("tmk_min"),
        F.max("tmk").alias("tmk_max"),
    )
    return per_key.where(F.col("rows") > 1).select(
        "sid", "date", "rows", "distinct_rows",
        (F.col("distinct_rows") > 1).alias("conflicting"), "tmk_min", "tmk_max",
    )
