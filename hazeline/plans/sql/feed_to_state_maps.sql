-- All maps, from the landed files and the responses that land.
-- uses: landing_area
-- uses: readings = clean_readings from landing_area as landed_files
-- uses: maps = all_state_maps from readings as station_readings
FROM maps
