-- The requests for which neither dashboard has a row.
-- uses: station_trend
-- uses: state_map
-- uses: dim_location
WITH unanswered AS (
    FROM (FROM dashboard_requests WHERE dashboard = 'trend') ANTI JOIN station_trend USING (state, city, station, selected_date)
    UNION
    FROM (FROM dashboard_requests WHERE dashboard = 'map') ANTI JOIN state_map USING (state, selected_date)
)
SELECT request_id, dashboard,
       CASE WHEN state IS NULL OR selected_date IS NULL OR dashboard = 'trend' AND city || station IS NULL
            THEN 'incomplete'
            WHEN EXISTS (FROM dim_location l
                         WHERE l.state = r.state AND (dashboard = 'map' OR l.city = r.city AND l.station = r.station))
            THEN 'no_readings' ELSE 'unknown_place' END AS reason
FROM unanswered r
