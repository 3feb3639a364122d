-- Two full rebuilds, before and after the merge, compared.
-- uses: merged_readings
-- uses: earlier = city_day
-- uses: later = city_day from merged_readings as station_readings
SELECT coalesce(n.measurement_date, o.measurement_date) AS measurement_date, coalesce(n.country, o.country) AS country,
       coalesce(n.state, o.state) AS state, coalesce(n.city, o.city) AS city,
       n.* EXCLUDE (measurement_date, country, state, city), o.aqi AS old_aqi,
       CASE WHEN o.aqi IS NULL THEN 'inserted' WHEN n.aqi IS NULL THEN 'deleted'
            WHEN n IS DISTINCT FROM o THEN 'updated' ELSE 'unchanged' END AS change
FROM later n FULL JOIN earlier o
  ON n.measurement_date = o.measurement_date AND n.country IS NOT DISTINCT FROM o.country
 AND n.state IS NOT DISTINCT FROM o.state AND n.city IS NOT DISTINCT FROM o.city
