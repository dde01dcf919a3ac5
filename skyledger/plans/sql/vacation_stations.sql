SELECT station_id, station_name, country, latitude, longitude,
       avg(high) * 9 / 50 + 32 AS avg_high_f, count(*) AS n_days,
       count(*) FILTER (high BETWEEN 184 AND 266) AS days_in_range
FROM highs JOIN stations USING (station_id) LEFT JOIN countries USING (country_code)
WHERE month(date) = 2
GROUP BY ALL
HAVING count(*) >= 20 AND 9 * sum(high) BETWEEN 1650 * count(*) AND 2400 * count(*)
