WITH days AS (
    SELECT station_id, element, date, max(data_value) AS value, bool_or(q_flag = 'D') AS flagged
    FROM (FROM weather UNION ALL BY NAME FROM weather_archive)
    WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')
      AND station_id IS NOT NULL AND date IS NOT NULL AND data_value IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT station_id, element, date_trunc('month', date)::DATE AS month_start,
           day(last_day(date)) AS length, count(*) AS n_days,
           count(*) FILTER (flagged) AS n_flagged_days,
           list((day(date), value) ORDER BY date) FILTER (day(date) <= 28) AS head,
           max(value) FILTER (day(date) = 29) AS v29,
           max(value) FILTER (day(date) = 30) AS v30,
           max(value) FILTER (day(date) = 31) AS v31
    FROM days GROUP BY ALL
    HAVING count(*) >= 20 AND count(DISTINCT value) FILTER (value <> 0) >= 3
)
SELECT a.station_id, a.element, a.month_start, a.n_days, a.n_flagged_days,
       count(*) FILTER (b.station_id = a.station_id) AS n_same_station,
       count(*) FILTER (b.station_id <> a.station_id) AS n_other_station,
       first(b.station_id ORDER BY b.month_start, b.station_id) AS match_station_id,
       min(b.month_start) AS match_month
FROM months a JOIN months b ON a.element = b.element AND a.head = b.head
WHERE (a.station_id, a.month_start) <> (b.station_id, b.month_start)
  AND (least(a.length, b.length) < 29 OR a.v29 IS NOT DISTINCT FROM b.v29)
  AND (least(a.length, b.length) < 30 OR a.v30 IS NOT DISTINCT FROM b.v30)
  AND (least(a.length, b.length) < 31 OR a.v31 IS NOT DISTINCT FROM b.v31)
GROUP BY ALL
