"""The five summary statistics of a measure, as one set of aggregate expressions.

Spark's central-moment aggregates merge partial buffers (count, mean, M2, M3, M4), so
the statistics are computed map-side and combined after the shuffle: a station holding
a large share of the rows does not land whole in one task.

Definitions over the non-null values x (n of them, mean m, Mk = sum of (x - m)^k):
tavg = m; tvar = M2 / (n - 1) (sample); tskewness = sqrt(n) M3 / M2^1.5 and
tkurtosis = n M4 / M2^2 - 3 (population, excess); tcount = n.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAT_COLUMNS = ["tavg", "tvar", "tskewness", "tkurtosis", "tcount"]


def five_statistics(x: Column) -> list[Column]:
    """Aggregates for tavg, tvar, tskewness, tkurtosis and tcount of ``x``.

    Null when undefined: tavg when n = 0, tvar when n < 2, skewness and kurtosis when
    n = 0 or all values are equal. tcount is never null.
    """
    return [
        F.avg(x).alias("tavg"),
        F.var_samp(x).alias("tvar"),
        F.skewness(x).alias("tskewness"),
        F.kurtosis(x).alias("tkurtosis"),
        F.count(x).alias("tcount"),
    ]
