"""Approximate per-station aggregates: sketches merged map-side, never full lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.cleaning import null_marker
from stationlake.schemas import MISSING_MARKER


def approx_days(obs: DataFrame, method: str = "bitmap", rsd: float = 0.01) -> DataFrame:
    """Per sid: distinct dates counted with a mergeable sketch, and the exact row count.

    ``bitmap`` (default): day numbers are a small integer domain, so a bitmap per
    32,768-day bucket (4 KB, OR-merged map-side, at most a few buckets per station
    for 1881 onwards) counts them without loss and without shuffling (sid, date)
    pairs. A HyperLogLog register collision alone would put a station with ten days
    off by 10%.
    ``hll``: HyperLogLog++ with relative standard error ``rsd``, for unbounded domains.
    """
    rows = F.count(F.lit(1)).alias("rows")
    if method == "hll":
        return obs.groupBy("sid").agg(F.approx_count_distinct("date", rsd).alias("days_est"), rows)
    if method != "bitmap":
        raise ValueError(f"method must be 'bitmap' or 'hll', not {method!r}")
    day = F.unix_date("date").cast("bigint")
    buckets = obs.groupBy("sid", F.bitmap_bucket_number(day).alias("b")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(day)).alias("bits"), rows
    )
    return buckets.groupBy("sid").agg(
        F.sum(F.bitmap_count("bits")).alias("days_est"), F.sum("rows").alias("rows")
    )


def approx_deciles(obs: DataFrame, measure: str = "tmk", probs=(0.1, 0.5, 0.9),
                   accuracy: int = 1000, marker: int = MISSING_MARKER) -> DataFrame:
    """Per sid with values: approximate quantiles, each an observed value, and the
    count n. The rank error is at most about n / ``accuracy`` (0.1% by default); the
    per-station sketch grows with ``accuracy``, not with n."""
    x = null_marker(measure, marker)
    per = obs.groupBy("sid").agg(
        F.percentile_approx(x, list(probs), accuracy).alias("q"),
        F.count(x).alias("n"),
    ).where(F.col("n") >= 1)
    names = [f"q{int(round(p * 100))}" for p in probs]
    return per.select("sid", *[F.col("q")[i].alias(n) for i, n in enumerate(names)], "n")
