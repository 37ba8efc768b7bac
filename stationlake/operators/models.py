"""Least-squares model of daily mean temperature from daily extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.cleaning import null_marker
from stationlake.schemas import MISSING_MARKER


def fit_tmk_from_extremes(obs: DataFrame, marker: int = MISSING_MARKER) -> DataFrame:
    """One row: intercept, b_txk, b_tnk, r2 and rows of tmk = a + b txk + c tnk.

    One scan. Spark's covariance aggregates merge centred partial sums, which stay
    accurate where raw sums of squares would cancel; the 2x2 normal equations are
    then solved in closed form as column expressions.
    """
    y, x1, x2 = null_marker("tmk", marker), null_marker("txk", marker), null_marker("tnk", marker)
    train = obs.select(y.alias("y"), x1.alias("x1"), x2.alias("x2")).where(
        F.col("y").isNotNull() & F.col("x1").isNotNull() & F.col("x2").isNotNull()
    )
    m = train.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("y").alias("my"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        F.var_pop("x1").alias("v1"), F.var_pop("x2").alias("v2"), F.var_pop("y").alias("vy"),
        F.covar_pop("x1", "x2").alias("c12"),
        F.covar_pop("x1", "y").alias("c1y"), F.covar_pop("x2", "y").alias("c2y"),
    )
    det = F.col("v1") * F.col("v2") - F.col("c12") * F.col("c12")
    # Extremes that move together, or not at all, leave one predictor, or none: the mean.
    both = det > 1e-9 * F.col("v1") * F.col("v2")
    one, two = F.try_divide("c1y", "v1"), F.try_divide("c2y", "v2")
    b1 = F.when(both, F.try_divide(F.col("c1y") * F.col("v2") - F.col("c2y") * F.col("c12"), det)).otherwise(F.coalesce(one, F.lit(0.0)))
    b2 = F.when(both, F.try_divide(F.col("c2y") * F.col("v1") - F.col("c1y") * F.col("c12"), det)).when(one.isNull(), F.coalesce(two, F.lit(0.0))).otherwise(0.0)
    solved = m.select("*", b1.alias("b_txk"), b2.alias("b_tnk"))
    return solved.select(
        (F.col("my") - F.col("b_txk") * F.col("m1") - F.col("b_tnk") * F.col("m2")).alias("intercept"),
        "b_txk",
        "b_tnk",
        F.try_divide(F.col("b_txk") * F.col("c1y") + F.col("b_tnk") * F.col("c2y"), F.col("vy")).alias("r2"),
        "rows",
    )


def fill_tmk(obs: DataFrame, model: dict, marker: int = MISSING_MARKER) -> DataFrame:
    """Rows whose tmk is missing (NULL or the marker) but whose txk and tnk are not, with
    tmk_filled from the fitted coefficients (three numbers; NULL ones give NULL)."""
    tmk, txk, tnk = (null_marker(c, marker) for c in ("tmk", "txk", "tnk"))
    rows = obs.where(tmk.isNull() & txk.isNotNull() & tnk.isNotNull())
    filled = (F.lit(model["intercept"]) + F.lit(model["b_txk"]) * F.col("txk")
              + F.lit(model["b_tnk"]) * F.col("tnk"))
    return rows.select("sid", "date", "txk", "tnk", filled.cast("double").alias("tmk_filled"))
