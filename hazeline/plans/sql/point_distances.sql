-- By brute force: the distance between each two points at most half a degree of latitude apart.
WITH points AS (
    SELECT DISTINCT latitude, longitude, radians(latitude) AS phi, radians(longitude) AS theta
    FROM station_readings WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT a.latitude, a.longitude, b.latitude AS neighbour_latitude, b.longitude AS neighbour_longitude,
       round(2 * 6371000 * asin(sqrt(least(1, sin((b.phi - a.phi) / 2) ^ 2
             + cos(a.phi) * cos(b.phi) * sin((b.theta - a.theta) / 2) ^ 2))))::BIGINT AS distance_m
FROM points a JOIN points b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
