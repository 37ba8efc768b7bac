SELECT 'obs_history' AS table_name, count(*) AS row_count FROM obs_history
UNION ALL SELECT 'station_catalog', count(*) FROM station_catalog
