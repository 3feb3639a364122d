-- The maps that were asked for.
-- uses: all_state_maps
FROM all_state_maps SEMI JOIN (FROM dashboard_requests WHERE dashboard = 'map') USING (state, selected_date)
