SELECT station_id,
       (year(date) + CASE WHEN latitude >= 0 AND month(date) > 6 THEN 1 ELSE 0 END)::INT AS season,
       count(*) AS n_days,
       count(*) FILTER (day_value > 0) AS n_snow_days,
       min(date) FILTER (day_value > 0) AS first_snow,
       max(date) FILTER (day_value > 0) AS last_snow,
       max(day_value) AS peak_mm,
       first(date ORDER BY day_value DESC, date) AS peak_date
FROM day_values JOIN stations USING (station_id)
WHERE element = 'SNWD' AND latitude IS NOT NULL
GROUP BY ALL
HAVING max(day_value) > 0
