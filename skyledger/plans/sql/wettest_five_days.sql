SELECT station_id, year(date)::INT AS year, max(total) / 10 AS total_mm,
       first(date ORDER BY total DESC, date) AS end_date, count(*) AS n_windows
FROM (
    SELECT station_id, date, sum(day_value) OVER five AS total, count(*) OVER five AS n_days
    FROM day_values
    WHERE element = 'PRCP'
    WINDOW five AS (PARTITION BY station_id ORDER BY date RANGE INTERVAL 4 DAYS PRECEDING))
WHERE n_days = 5
GROUP BY ALL
