SELECT station_id, year(midsummer)::INT AS season, count(*) AS n_days,
       count(*) FILTER (day_value < 0) AS n_frost_days,
       max(date) FILTER (day_value < 0 AND date < midsummer) AS last_spring_frost,
       min(date) FILTER (day_value < 0 AND date >= midsummer) AS first_autumn_frost,
       (first_autumn_frost - last_spring_frost - 1)::INT AS frost_free_days
FROM (
    SELECT *, CASE WHEN latitude >= 0 THEN make_date(year(date), 7, 1)
                   WHEN month(date) <= 6 THEN make_date(year(date), 1, 1)
                   ELSE make_date(year(date) + 1, 1, 1) END AS midsummer
    FROM day_values JOIN stations USING (station_id)
    WHERE element = 'TMIN' AND latitude IS NOT NULL)
GROUP BY station_id, midsummer
HAVING count(*) >= 300
