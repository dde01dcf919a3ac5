SELECT station_id, date, high, day_value AS low, high - day_value AS day_range
FROM highs JOIN day_values USING (station_id, date)
WHERE element = 'TMIN'
