SELECT station_id, count(DISTINCT later.year) + 1 AS n_years,
       min(earlier.year) AS first_year, max(later.year) AS last_year,
       10 * median((later.mean_c - earlier.mean_c) / (later.year - earlier.year)) AS c_per_decade
FROM full_years earlier JOIN full_years later USING (station_id)
WHERE earlier.year < later.year
GROUP BY ALL
HAVING count(*) >= 3
