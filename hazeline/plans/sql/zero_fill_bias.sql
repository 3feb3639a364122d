-- Published means beside means of measured values.
-- uses: city_day
-- uses: measured_series
WITH published AS (
    SELECT measurement_date, country, state, city, upper(replace(measure, '_avg', '')) AS pollutant, published
    FROM (UNPIVOT city_day ON COLUMNS('.*_avg') INTO NAME measure VALUE published)
    WHERE country || state || city IS NOT NULL
), hourly AS (
    SELECT hour_ts::DATE AS measurement_date, hour_ts, country, state, city, pollutant, avg(value) AS mean,
           count(*) AS n
    FROM measured_series GROUP BY ALL
)
SELECT p.*, avg(mean) AS measured_mean, count(mean) AS hours, coalesce(sum(n), 0)::BIGINT AS station_hours
FROM published p LEFT JOIN hourly USING (measurement_date, country, state, city, pollutant) GROUP BY ALL
