WITH february AS (SELECT * FROM highs WHERE month(date) = 2),
records AS (
    SELECT station_id, count(*) AS n_days, min(year(date)) AS first_year,
           max(year(date)) AS last_year
    FROM february
    GROUP BY ALL
),
judged AS (
    SELECT station_id, first_year < last_year AND 10 * n_days >= 9 * list_sum(
               [day(make_date(y, 3, 1) - 1) FOR y IN generate_series(first_year, last_year)]
           ) AS covered
    FROM records
)
SELECT year(date)::INT AS year,
       count(DISTINCT station_id) FILTER (covered) AS n_covered,
       count(DISTINCT station_id) FILTER (NOT covered) AS n_dropped,
       avg(high) FILTER (covered) / 10 AS avg_high_c
FROM february JOIN judged USING (station_id)
GROUP BY ALL
