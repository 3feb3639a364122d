-- The mean position of each map's bubbles.
-- uses: state_map
SELECT state, selected_date, count(*) AS bubbles, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM state_map GROUP BY ALL
