WITH rain AS (
    SELECT station_id, year(date)::INT AS year, date, day_value
    FROM day_values
    WHERE element = 'PRCP'
),
longest AS (
    SELECT station_id, year, count(*) AS dry_days, min(date) AS dry_start
    FROM (
        SELECT *, date - row_number() OVER (PARTITION BY station_id ORDER BY date)::INT AS spell
        FROM rain
        WHERE day_value < 10)
    GROUP BY station_id, year, spell
    QUALIFY row_number() OVER (PARTITION BY station_id, year ORDER BY dry_days DESC, dry_start) = 1
)
SELECT station_id, year, count(*) AS n_days, count(*) FILTER (day_value >= 10) AS n_wet_days,
       sum(day_value) / 10 AS total_mm, coalesce(dry_days, 0) AS longest_dry_days, dry_start
FROM rain LEFT JOIN longest USING (station_id, year)
GROUP BY ALL
