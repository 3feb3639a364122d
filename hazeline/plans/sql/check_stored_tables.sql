-- The size of each modelled table.
-- omits: preview
-- uses: station_hour
-- uses: dim_date
-- uses: dim_location
-- uses: city_hour
-- uses: city_day
SELECT *, least(row_count, 10)::INT AS preview_rows
FROM (
    SELECT 'station_hour' AS table_name, 'clean' AS layer, count(*) AS row_count FROM station_hour
    UNION ALL SELECT 'aqi_wide', 'consumption', count(*) FROM station_hour
    UNION ALL SELECT 'dim_date', 'consumption', count(*) FROM dim_date
    UNION ALL SELECT 'dim_location', 'consumption', count(*) FROM dim_location
    UNION ALL SELECT 'air_quality_fact', 'consumption', count(*) FROM station_hour
    UNION ALL SELECT 'city_hour', 'consumption', count(*) FROM city_hour
    UNION ALL SELECT 'city_day', 'consumption', count(*) FROM city_day
)
