WITH reported AS (
    SELECT station_id, date, count(*) AS n,
           date - lag(date) OVER (PARTITION BY station_id ORDER BY date) AS pause
    FROM weather
    WHERE station_id IS NOT NULL AND date IS NOT NULL
    GROUP BY station_id, date
)
SELECT station_id, min(date) AS start_date, max(date) AS end_date, sum(n)::BIGINT AS n_rows
FROM (
    SELECT *, count(*) FILTER (pause > 7) OVER (PARTITION BY station_id ORDER BY date) AS outages
    FROM reported)
GROUP BY station_id, outages
