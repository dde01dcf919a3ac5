SELECT year, avg(mean_c) AS avg_high_c, count(*) AS n_stations, sum(n)::BIGINT AS n_obs
FROM (
    SELECT station_id, year(date)::INT AS year, avg(data_value) / 10 AS mean_c, count(*) AS n
    FROM usable
    WHERE element = 'TMAX'
    GROUP BY ALL)
GROUP BY ALL
