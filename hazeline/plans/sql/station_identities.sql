-- By brute force: all location rows that each row reaches through equal names or equal points.
-- omits: identity_id
-- uses: dim_location
WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM dim_location),
links AS (
    SELECT a.id, b.id AS other FROM numbered a JOIN numbered b USING (country, state, city, station)
    UNION
    SELECT a.id, b.id FROM numbered a JOIN numbered b USING (latitude, longitude)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), reach AS (
    SELECT id, id AS other FROM numbered UNION SELECT r.id, l.other FROM reach r JOIN links l ON l.id = r.other
)
SELECT a.* EXCLUDE (id, location_pk), count(*) AS members, min(b.location_pk) AS least_location_pk
FROM reach r JOIN numbered a ON a.id = r.id JOIN numbered b ON b.id = r.other GROUP BY ALL
