SELECT station_id, element, count(DISTINCT date) AS n_days, min(date) AS first_date,
       max(date) AS last_date, count(DISTINCT date) / (max(date) - min(date) + 1) AS coverage
FROM usable
WHERE element IS NOT NULL
GROUP BY ALL
