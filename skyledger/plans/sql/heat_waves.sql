WITH thresholds AS (
    SELECT station_id, list_sort(list(high))[(9 * count(*) + 9) // 10] AS threshold
    FROM highs
    GROUP BY station_id
    HAVING count(*) >= 300
)
SELECT station_id, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days,
       max(high) / 10 AS peak_c, threshold / 10 AS threshold_c
FROM (
    SELECT *, date - row_number() OVER (PARTITION BY station_id ORDER BY date)::INT AS wave
    FROM highs JOIN thresholds USING (station_id)
    WHERE high > threshold)
GROUP BY station_id, threshold, wave
HAVING count(*) >= 3
