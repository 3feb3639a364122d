-- Each spot takes the least number among the spots it touches, until nothing changes.
-- uses: aqi_wide
WITH RECURSIVE spots AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY hour_ts, y, x) AS id
    FROM (
        SELECT date_trunc('hour', index_record_ts) AS hour_ts, floor(latitude / 0.25)::INT AS y,
               floor(longitude / 0.25)::INT AS x, max(aqi) AS aqi
        FROM aqi_wide WHERE aqi > 200 AND abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL
    )
), touches AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM spots a JOIN spots b
      ON b.hour_ts BETWEEN a.hour_ts - INTERVAL 1 HOUR AND a.hour_ts + INTERVAL 1 HOUR
     AND abs(a.y - b.y) <= 1 AND abs(a.x - b.x) <= 1
), labels(id, event) USING KEY (id) AS (
    SELECT id, id FROM spots
    UNION ALL
    SELECT t.other, min(l.event) FROM labels l JOIN touches t ON t.id = l.id
    JOIN recurring.labels held ON held.id = t.other AND l.event < held.event GROUP BY t.other
)
SELECT min(hour_ts) AS first_hour, arg_min(y, id) AS first_row, arg_min(x, id) AS first_col, max(hour_ts) AS last_hour,
       count(*) AS spots, count(DISTINCT (y, x)) AS cells, max(aqi) AS peak_aqi
FROM spots JOIN labels USING (id) GROUP BY event
