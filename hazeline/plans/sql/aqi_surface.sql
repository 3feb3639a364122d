-- By brute force: each point against all nodes of the seven grid rows around it.
-- uses: aqi_wide
WITH levels AS (
    SELECT index_record_ts::DATE AS measurement_date, latitude, longitude, avg(aqi) AS level
    FROM aqi_wide WHERE aqi > 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL
), near_rows AS (
    SELECT *, (round(latitude * 10) + unnest(range(-3, 4)))::INT AS grid_row
    FROM (SELECT DISTINCT latitude, longitude FROM levels)
), distances AS (
    SELECT *, round(2 * 6371000 * asin(sqrt(least(1, sin(radians(grid_row / 10 - latitude) / 2) ^ 2
              + cos(radians(latitude)) * cos(radians(grid_row / 10))
                  * sin(radians(grid_col / 10 - longitude) / 2) ^ 2)))) AS metres
    FROM (SELECT *, unnest(range(-1800, 1800))::INT AS grid_col FROM near_rows WHERE abs(grid_row) <= 900)
)
SELECT measurement_date, grid_row, grid_col, count(*) AS points, min(metres)::BIGINT AS nearest_m,
       sum(level / greatest(metres, 1000) ^ 2) / sum(1 / greatest(metres, 1000) ^ 2) AS aqi_estimate
FROM levels JOIN (FROM distances WHERE metres <= 25000) USING (latitude, longitude) GROUP BY ALL
