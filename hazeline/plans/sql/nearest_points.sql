-- The five nearest other points within 50 km.
-- uses: point_distances
SELECT *, row_number() OVER (PARTITION BY latitude, longitude
                             ORDER BY distance_m, neighbour_latitude, neighbour_longitude)::INT AS position
FROM point_distances
WHERE distance_m <= 50000 AND (latitude <> neighbour_latitude OR longitude <> neighbour_longitude)
QUALIFY position <= 5
