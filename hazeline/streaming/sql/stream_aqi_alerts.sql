-- Crossings of 200 over each station's whole history.
-- uses: aqi_wide
WITH rated AS (
    SELECT country, state, city, station, index_record_ts AS measurement_time, max(aqi) AS aqi
    FROM aqi_wide WHERE country || state || city || station IS NOT NULL GROUP BY ALL HAVING max(aqi) > 0
)
SELECT *, CASE WHEN aqi > 200 AND coalesce(previous_aqi, 0) <= 200 THEN 'raised'
               WHEN aqi <= 200 AND previous_aqi > 200 THEN 'cleared' END AS alert
FROM (SELECT *, lag(aqi) OVER (PARTITION BY country, state, city, station ORDER BY measurement_time) AS previous_aqi
      FROM rated)
WHERE alert IS NOT NULL
