SELECT station_id, year(date)::INT AS year, count(*) AS n_days,
       sum(greatest(18 - mean_c, 0)) AS heating_degree_days,
       sum(greatest(mean_c - 18, 0)) AS cooling_degree_days,
       sum(greatest(mean_c - 10, 0)) AS growing_degree_days
FROM (
    SELECT station_id, date, avg(day_value) / 10 AS mean_c
    FROM day_values
    WHERE element IN ('TMAX', 'TMIN')
    GROUP BY ALL
    HAVING count(*) = 2)
GROUP BY ALL
