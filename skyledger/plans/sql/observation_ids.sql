SELECT DISTINCT station_id, date, element,
       md5(station_id || '|' || strftime(date, '%Y-%m-%d') || '|' || element) AS observation_id
FROM weather
WHERE station_id IS NOT NULL AND date IS NOT NULL AND element IS NOT NULL
