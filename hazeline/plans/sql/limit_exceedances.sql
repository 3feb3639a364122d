-- Every station's means, as exact sums and counts, against every limit that applies to them.
-- uses: measured_series
WITH means AS (
    SELECT country, state, city, pollutant, hour_ts::DATE AS day, 24 AS averaging_hours, sum(value) AS total, count(*) AS n
    FROM measured_series
    GROUP BY country, state, city, station, pollutant, day
    HAVING n >= 18
    UNION ALL
    SELECT country, state, city, pollutant, hour_ts::DATE, 8, sum(value) OVER last_8, count(*) OVER last_8 AS n
    FROM measured_series
    WINDOW last_8 AS (PARTITION BY country, state, city, station, pollutant
                       ORDER BY hour_ts RANGE INTERVAL 7 HOURS PRECEDING)
    QUALIFY n >= 6
)
SELECT limit_id, country, state, city, year(day)::INT AS year, pollutant, averaging_hours, limit_value,
       count(DISTINCT day) AS assessed_days, count(DISTINCT day) FILTER (total > limit_value * n) AS exceedance_days,
       max(total::DOUBLE / n) AS max_mean
FROM means JOIN pollutant_limits USING (country, pollutant, averaging_hours)
WHERE limit_value IS NOT NULL AND day BETWEEN coalesce(valid_from, day) AND coalesce(valid_to, day)
GROUP BY ALL
