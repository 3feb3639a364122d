-- Days with readings, newest first.
SELECT *, row_number() OVER (ORDER BY measurement_date DESC) AS position
FROM (SELECT DISTINCT index_record_ts::DATE AS measurement_date FROM station_readings)
