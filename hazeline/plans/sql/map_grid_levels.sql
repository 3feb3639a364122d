-- Daily AQI in cells of 4, 1 and 0.25 degrees.
-- uses: aqi_wide
SELECT index_record_ts::DATE AS measurement_date, zoom, floor(latitude / size)::INT AS cell_row,
       floor(longitude / size)::INT AS cell_col, count(*) AS station_hours,
       count(DISTINCT (latitude, longitude)) AS points,
       avg(aqi) AS mean_aqi, max(aqi) AS max_aqi
FROM (SELECT *, unnest([0, 1, 2]) AS zoom, unnest([4, 1, 0.25]) AS size FROM aqi_wide)
WHERE aqi > 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL
