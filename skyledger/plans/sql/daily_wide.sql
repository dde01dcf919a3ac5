SELECT station_id, date,
       max(day_value) FILTER (element = 'TMAX') / 10 AS tmax_c,
       max(day_value) FILTER (element = 'TMIN') / 10 AS tmin_c,
       max(day_value) FILTER (element = 'PRCP') / 10 AS prcp_mm,
       max(day_value) FILTER (element = 'SNOW') AS snow_mm,
       max(day_value) FILTER (element = 'SNWD') AS snwd_mm
FROM day_values
GROUP BY ALL
