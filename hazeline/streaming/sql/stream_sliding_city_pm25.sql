-- Each measured hour in its four windows.
-- uses: measured_series
SELECT country, state, city, time_bucket(INTERVAL 6 HOURS, hour_ts) - to_hours(back) AS window_start,
       count(*) AS station_hours, avg(value) AS mean_pm25, max(value) AS max_pm25
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM measured_series WHERE pollutant = 'PM25') GROUP BY ALL
