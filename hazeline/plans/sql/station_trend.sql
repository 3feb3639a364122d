-- All rows at the points of each selected station, on the selected day.
-- uses: aqi_wide
-- uses: dim_location
SELECT s.*, index_record_ts AS measurement_time, aqi_hour AS hour, try_cast(l.latitude AS DECIMAL(10, 7)) AS latitude,
       try_cast(l.longitude AS DECIMAL(10, 7)) AS longitude, COLUMNS('.*_avg'), prominent_pollutant, aqi
FROM (SELECT DISTINCT state, city, station, selected_date FROM dashboard_requests WHERE dashboard = 'trend') s
JOIN dim_location l ON l.state = s.state AND l.city = s.city AND l.station = s.station
JOIN aqi_wide w ON w.latitude IS NOT DISTINCT FROM l.latitude AND w.longitude IS NOT DISTINCT FROM l.longitude
               AND index_record_ts::DATE = selected_date
