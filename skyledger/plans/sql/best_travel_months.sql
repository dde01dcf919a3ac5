SELECT station_id, station_name, country, month, n_days, n_fine_days
FROM (
    SELECT station_id, month(date)::INT AS month, count(*) AS n_days,
           count(*) FILTER (high BETWEEN 184 AND 266 AND day_value < 10) AS n_fine_days
    FROM highs JOIN day_values USING (station_id, date)
    WHERE element = 'PRCP'
    GROUP BY ALL)
JOIN stations USING (station_id)
LEFT JOIN countries USING (country_code)
WHERE n_days >= 20 AND n_fine_days > 0
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY n_fine_days / n_days DESC, n_days DESC, month) = 1
