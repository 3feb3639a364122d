-- The location dimension with sightings and counts.
SELECT ('0x' || md5(coalesce(latitude::TEXT, '~') || '|' || coalesce(longitude::TEXT, '~'))[:15])::BIGINT
           AS location_pk, *
FROM (
    SELECT latitude, longitude, country, replace(state, '_', ' ') AS state, city, station,
           min(index_record_ts) AS first_seen, max(index_record_ts) AS last_seen, count(*) AS readings
    FROM station_readings GROUP BY ALL
)
