-- Each point's hourly AQI against its neighbours' median.
-- uses: aqi_wide
-- uses: nearest_points
WITH hourly AS (
    SELECT latitude, longitude, date_trunc('hour', index_record_ts) AS hour_ts, max(aqi) AS aqi
    FROM aqi_wide GROUP BY ALL HAVING max(aqi) > 0
), compared AS (
    SELECT h.*, count(*)::INT AS neighbours, median(o.aqi)::DOUBLE AS neighbour_median
    FROM hourly h JOIN nearest_points n ON n.latitude = h.latitude AND n.longitude = h.longitude
    JOIN hourly o ON o.latitude = neighbour_latitude AND o.longitude = neighbour_longitude AND o.hour_ts = h.hour_ts
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, CASE WHEN aqi > 2 * neighbour_median THEN 'high'
            WHEN aqi < neighbour_median / 2 THEN 'low' ELSE 'ok' END AS verdict
FROM compared
