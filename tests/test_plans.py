"""Physical-plan properties the jobs rely on at scale, checked on small tables.

* Statistics aggregate map-side before their one shuffle, so a hot station is
  reduced before it moves.
* Only the archive scan runs Python; every observation job stays in the JVM.
* Scans read only the columns a job uses.
"""

from stationlake.plans import analysis, catalog
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_aggregate_partially_before_the_shuffle(spark):
    plan = plan_of(analysis.all_station_statistics(spark, f"{data_root()}/sf0.001"))
    assert plan.index("partial_skewness") > plan.index("Exchange hashpartitioning(sid")
    assert "ReadSchema: struct<sid:int,tmk:double>" in plan


def test_observation_jobs_run_no_python(spark):
    base = f"{data_root()}/sf0.001"
    for job in (analysis.monthly_station_climate, analysis.rolling_mean_30d, analysis.duplicate_key_report,
                analysis.station_records, catalog.state_statistics, catalog.station_report):
        plan = plan_of(job(spark, base))
        for node in ("PythonUDF", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan, (job.__name__, node)


def test_station_days_prune_columns(spark):
    plan = plan_of(analysis.growing_degree_days(spark, f"{data_root()}/sf0.001"))
    assert "ReadSchema: struct<sid:int,date:date,tmk:double>" in plan


def test_materialised_station_days_give_the_same_climatology(spark, scratch):
    from stationlake.operators import climate
    from stationlake.plans import analysis
    from stationlake.sinks import replace_table
    from stationlake.sources import read_table
    from tests.frames import assert_same_rows

    base = f"{data_root()}/odd"
    replace_table(analysis.station_day_values(spark, base), f"{scratch}/days",
                  cluster_by=["sid", "date"], sort_by=["sid", "date"])
    days = read_table(spark, f"{scratch}/days")
    assert_same_rows(climate.monthly_climate(days).toPandas(),
                     analysis.monthly_station_climate(spark, base).toPandas())
