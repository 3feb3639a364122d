-- Every request against every time of its station that was known by then.
-- uses: aqi_wide
WITH known AS (
    SELECT replace(state, '_', ' ') AS state, city, station, index_record_ts, max(file_load_ts) AS known_at
    FROM station_readings GROUP BY ALL
), newest AS (
    SELECT request_id, requested_at, r.state, r.city, r.station, max(index_record_ts) AS index_record_ts
    FROM dashboard_requests r
    LEFT JOIN known k ON k.state = r.state AND k.city = r.city AND k.station = r.station AND known_at <= requested_at
    WHERE dashboard = 'trend' GROUP BY ALL
)
SELECT request_id, index_record_ts AS measurement_time, max(aqi) AS aqi,
       floor((epoch_us(requested_at) - epoch_us(index_record_ts)) / 1e6)::BIGINT AS age_seconds
FROM newest LEFT JOIN aqi_wide USING (state, city, station, index_record_ts) GROUP BY ALL
