-- The location rows that rank first in their city by key.
-- uses: dim_location
FROM dim_location WHERE country || state || city IS NOT NULL
QUALIFY location_pk = min(location_pk) OVER (PARTITION BY country, state, city)
