-- Each city-day joined to the readings at its city's points.
-- uses: clean_readings
-- uses: build_warehouse
WITH points AS (
    SELECT DISTINCT [country, replace(state, '_', ' '), city] AS names, [latitude, longitude] AS point FROM clean_readings
)
SELECT measurement_date, d.country, d.state, d.city, file_name, aqi, r.feed, index_record_ts, r.file_load_ts, file_md5,
       count(*) AS readings,
       count(*) FILTER ([r.country, replace(r.state, '_', ' '), r.city] IS DISTINCT FROM names) AS borrowed_readings
FROM build_warehouse d
JOIN points ON names IS NOT DISTINCT FROM [d.country, d.state, d.city]
JOIN clean_readings r ON point IS NOT DISTINCT FROM [latitude, longitude] AND index_record_ts::DATE = measurement_date
JOIN (SELECT file_name, md5(payload) AS file_md5 FROM landed_files) USING (file_name)
GROUP BY ALL
