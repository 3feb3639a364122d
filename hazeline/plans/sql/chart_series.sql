-- Nine points per trend row.
-- uses: station_trend
SELECT * EXCLUDE (latitude, longitude), if(chart = 'point', latitude::DOUBLE, NULL) AS lat,
       if(chart = 'point', longitude::DOUBLE, NULL) AS lon
FROM (
    SELECT state, city, station, selected_date, hour, latitude, longitude,
           unnest(['aqi'] || repeat(['pollutants'], 7) || ['point']) AS chart,
           unnest(['AQI', 'PM2.5', 'PM10', 'SO2', 'NO2', 'NH3', 'CO', 'O3', 'AQI']) AS series,
           unnest([aqi, pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg, aqi]) AS value
    FROM station_trend
)
