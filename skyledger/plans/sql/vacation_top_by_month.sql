SELECT month,
       row_number() OVER (
           PARTITION BY month ORDER BY days_in_range / n_days DESC, n_days DESC, station_id
       )::INT AS place,
       station_id, station_name, country, n_days, days_in_range
FROM (
    SELECT month(date)::INT AS month, station_id, station_name, country, count(*) AS n_days,
           count(*) FILTER (high BETWEEN 184 AND 266) AS days_in_range
    FROM highs JOIN stations USING (station_id) LEFT JOIN countries USING (country_code)
    GROUP BY ALL)
WHERE n_days >= 20
QUALIFY place <= 20
