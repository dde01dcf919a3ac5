SELECT element,
       CASE element
           WHEN 'PRCP' THEN 'Precipitation' WHEN 'SNOW' THEN 'Snowfall'
           WHEN 'SNWD' THEN 'Snow depth' WHEN 'TMAX' THEN 'Maximum temperature'
           WHEN 'TMIN' THEN 'Minimum temperature'
       END AS description,
       count(*) AS n_obs, count(DISTINCT station_id) AS n_stations,
       min(date) AS first_date, max(date) AS last_date,
       min(data_value) FILTER (q_flag IS NULL) AS min_value,
       max(data_value) FILTER (q_flag IS NULL) AS max_value
FROM weather
WHERE element IS NOT NULL
GROUP BY ALL
