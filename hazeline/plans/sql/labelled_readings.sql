-- Readings with their pollutant's label and their average as a number, each null where there is none.
SELECT *,
       CASE lower(pollutant_id) WHEN 'pm2.5' THEN 'PM25' WHEN 'pm10' THEN 'PM10' WHEN 'so2' THEN 'SO2'
            WHEN 'no2' THEN 'NO2' WHEN 'nh3' THEN 'NH3' WHEN 'co' THEN 'CO' WHEN 'ozone' THEN 'O3' END AS pollutant,
       CASE WHEN regexp_full_match(pollutant_avg, '-?\d{1,9}(\.\d{1,6})?')
            THEN pollutant_avg END::DECIMAL(18, 6) AS number
FROM station_readings
