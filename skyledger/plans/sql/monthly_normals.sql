SELECT station_id, element, month, count(*) AS n_years, avg(mean) AS normal,
       min(mean) AS lowest_mean, max(mean) AS highest_mean
FROM (
    SELECT station_id, element, year(date), month(date)::INT AS month, avg(day_value) / 10 AS mean
    FROM day_values
    WHERE element IN ('TMAX', 'TMIN', 'PRCP') AND year(date) BETWEEN 1991 AND 2020
    GROUP BY ALL
    HAVING count(*) >= 20)
GROUP BY ALL
