"""Structured Streaming jobs over landing folders of archives."""

from stationlake.streaming.archives import (
    StreamPaths,
    archive_stream,
    delivery_counts,
    delivery_counts_stream,
    ingest_archive_stream,
    ingested_observations,
    late_observations,
    late_observations_stream,
    new_records,
    new_records_stream,
    station_statistics_stream,
    station_statistics_table,
)

__all__ = [
    "StreamPaths", "archive_stream", "delivery_counts", "delivery_counts_stream", "ingest_archive_stream",
    "ingested_observations", "late_observations", "late_observations_stream", "new_records", "new_records_stream",
    "station_statistics_stream", "station_statistics_table",
]
