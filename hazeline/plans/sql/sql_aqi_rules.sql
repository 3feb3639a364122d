-- The rules applied to each pollutant's numerically greatest, unrounded value.
-- uses: labelled_readings
WITH unrounded AS (
    SELECT index_record_ts, country, state, city, station, latitude, longitude,
           [max(number) FILTER (pollutant = 'PM25'), max(number) FILTER (pollutant = 'PM10'),
            max(number) FILTER (pollutant = 'SO2'), max(number) FILTER (pollutant = 'NO2'),
            max(number) FILTER (pollutant = 'NH3'), max(number) FILTER (pollutant = 'CO'),
            max(number) FILTER (pollutant = 'O3')] AS v
    FROM labelled_readings GROUP BY ALL
)
SELECT * EXCLUDE (v),
       ['PM25', 'PM10', 'SO2', 'NO2', 'NH3', 'CO', 'O3'][list_position(v, list_max(v))] AS prominent_pollutant,
       (list_max(v[1:2]) > 0)::BIGINT + least(2, len([gas FOR gas IN v[3:7] IF gas <> 0])) AS score,
       trunc(v[1])::BIGINT AS pm25_whole,
       if(score = 3, list_max([trunc(x) FOR x IN v]), 0)::BIGINT AS aqi
FROM (SELECT * REPLACE (replace(state, '_', ' ') AS state, [coalesce(x, 0) FOR x IN v] AS v) FROM unrounded)
