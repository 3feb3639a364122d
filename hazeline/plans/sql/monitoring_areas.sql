-- By brute force: all points that each point reaches in steps of at most 10 km.
-- uses: point_distances
WITH RECURSIVE reach AS (
    SELECT DISTINCT latitude, longitude, [latitude, longitude] AS other FROM point_distances
    UNION
    SELECT r.latitude, r.longitude, [neighbour_latitude, neighbour_longitude]
    FROM reach r JOIN point_distances d ON r.other = [d.latitude, d.longitude] AND distance_m <= 10000
)
SELECT latitude, longitude, min(other)[1] AS area_latitude, min(other)[2] AS area_longitude, count(*) AS area_points
FROM reach GROUP BY ALL
