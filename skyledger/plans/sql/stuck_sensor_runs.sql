SELECT station_id, element, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days,
       data_value, count(*) FILTER (n_flags > 0) AS n_flagged_days
FROM (
    SELECT *, date - row_number() OVER (
               PARTITION BY station_id, element, data_value ORDER BY date)::INT AS run
    FROM (
        SELECT station_id, element, date, max(data_value) AS data_value, count(q_flag) AS n_flags
        FROM weather
        WHERE element IN ('TMAX', 'TMIN')
          AND station_id IS NOT NULL AND date IS NOT NULL AND data_value IS NOT NULL
        GROUP BY ALL))
GROUP BY station_id, element, data_value, run
HAVING count(*) >= 5
