"""DataFrame to DataFrame building blocks used by the jobs in ``stationlake.plans``."""
