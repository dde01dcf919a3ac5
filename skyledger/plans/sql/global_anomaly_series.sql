WITH months AS (
    SELECT station_id, year(date)::INT AS year, month(date) AS month, avg(high) / 10 AS mean_c
    FROM highs
    GROUP BY ALL
    HAVING count(*) >= 20
),
usual AS (
    SELECT station_id, month, avg(mean_c) AS usual_c FROM months GROUP BY ALL HAVING count(*) >= 2
),
cells AS (
    SELECT year, 5 * floor(latitude / 5) AS south, 5 * floor(longitude / 5) AS west,
           avg(mean_c - usual_c) AS anomaly, count(DISTINCT station_id) AS n
    FROM months JOIN usual USING (station_id, month) JOIN located USING (station_id)
    WHERE latitude < 90 AND longitude < 180
    GROUP BY ALL
)
SELECT year, sum(anomaly * cos(radians(south + 2.5))) / sum(cos(radians(south + 2.5))) AS anomaly_c,
       count(*) AS n_cells, sum(n)::BIGINT AS n_stations
FROM cells
GROUP BY ALL
