SELECT today.station_id, today.element, today.date, today.day_value AS data_value,
       yesterday.day_value AS value_before, tomorrow.day_value AS value_after
FROM day_values today
JOIN day_values yesterday
    ON yesterday.station_id = today.station_id AND yesterday.element = today.element
   AND yesterday.date = today.date - 1
JOIN day_values tomorrow
    ON tomorrow.station_id = today.station_id AND tomorrow.element = today.element
   AND tomorrow.date = today.date + 1
WHERE today.element IN ('TMAX', 'TMIN')
  AND (data_value - value_before > 250 AND data_value - value_after > 250
       OR value_before - data_value > 250 AND value_after - data_value > 250)
