-- The rows of "measures" with the prominent pollutant and the AQI. The rules see whole numbers.
SELECT * EXCLUDE (seven, whole),
       ['PM25', 'PM10', 'SO2', 'NO2', 'NH3', 'CO', 'O3'][list_position(whole, list_max(whole))] AS prominent_pollutant,
       if(list_max(whole[1:2]) > 0 AND len([gas FOR gas IN whole[3:7] IF gas <> 0]) >= 2, list_max(seven), 0) AS aqi
FROM (
    SELECT *, [pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg] AS seven,
           [round(v) FOR v IN seven] AS whole
    FROM measures
)
