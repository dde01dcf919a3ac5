SELECT station_id, element, date + step::INT AS date,
       (day_value + (next_value::DOUBLE - day_value) * step / apart) / 10 AS filled_c,
       (apart - 1)::INT AS gap_days
FROM (
    SELECT *, unnest(range(1, apart)) AS step
    FROM (
        SELECT *, lead(date) OVER days - date AS apart, lead(day_value) OVER days AS next_value
        FROM day_values
        WHERE element IN ('TMAX', 'TMIN')
        WINDOW days AS (PARTITION BY station_id, element ORDER BY date))
    WHERE apart BETWEEN 2 AND 4)
