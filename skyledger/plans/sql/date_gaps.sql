SELECT station_id, element, date + 1 AS gap_start, next_date - 1 AS gap_end,
       (next_date - date - 1)::INT AS missing_days
FROM (
    SELECT *, lead(date) OVER (PARTITION BY station_id, element ORDER BY date) AS next_date
    FROM (SELECT DISTINCT station_id, element, date FROM usable WHERE element IS NOT NULL))
WHERE next_date - date > 1
