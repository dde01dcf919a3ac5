SELECT station_id, date,
       CASE a.element WHEN 'TMIN' THEN 'low_above_high' ELSE 'snow_without_precipitation' END
           AS rule,
       a.day_value AS suspect_value, b.day_value AS other_value
FROM day_values a JOIN day_values b USING (station_id, date)
WHERE (a.element = 'TMIN' AND b.element = 'TMAX' AND a.day_value > b.day_value)
   OR (a.element = 'SNOW' AND b.element = 'PRCP' AND a.day_value > 0 AND b.day_value = 0)
