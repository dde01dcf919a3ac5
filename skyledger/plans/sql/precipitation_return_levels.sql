WITH maxima AS (
    SELECT station_id, year(date)::INT AS year, max(data_value) / 10 AS mm
    FROM (FROM weather UNION ALL BY NAME FROM weather_archive)
    WHERE element = 'PRCP' AND station_id IS NOT NULL AND data_value >= 0 AND q_flag IS NULL
    GROUP BY ALL HAVING count(DISTINCT date) >= 300
),
fits AS (
    SELECT station_id, avg(abs(a.mm - b.mm)) / (2 * ln(2)) AS scale
    FROM maxima a JOIN maxima b USING (station_id)
    WHERE a.year <> b.year
    GROUP BY ALL HAVING count(DISTINCT a.year) >= 30
)
SELECT station_id, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
       max(mm) AS record_mm,
       avg(mm) - max(scale) * (0.5772156649 + ln(-ln(1 - 1 / 10))) AS level_10_mm,
       avg(mm) - max(scale) * (0.5772156649 + ln(-ln(1 - 1 / 50))) AS level_50_mm,
       avg(mm) - max(scale) * (0.5772156649 + ln(-ln(1 - 1 / 100))) AS level_100_mm
FROM maxima LEFT JOIN fits USING (station_id)
GROUP BY station_id
