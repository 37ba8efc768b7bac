"""End-to-end jobs over a folder of tables, one function ``job(spark, folder)`` each."""

from stationlake.plans import analysis, archives, catalog, config, jobs
