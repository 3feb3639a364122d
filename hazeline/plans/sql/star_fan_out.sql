-- Points with several names or repeated fact keys.
-- uses: station_hour
-- uses: dim_location
SELECT l.*, fact_rows, repeated_keys, location_rows * fact_rows AS joined_rows
FROM (
    SELECT latitude, longitude, count(*) AS location_rows, count(DISTINCT (country, state, city)) AS cities
    FROM dim_location GROUP BY ALL
) l JOIN (
    SELECT latitude, longitude, count(*) AS fact_rows, count(*) - count(DISTINCT index_record_ts) AS repeated_keys
    FROM station_hour GROUP BY ALL
) h ON l.latitude IS NOT DISTINCT FROM h.latitude AND l.longitude IS NOT DISTINCT FROM h.longitude
WHERE location_rows > 1 OR repeated_keys > 0
