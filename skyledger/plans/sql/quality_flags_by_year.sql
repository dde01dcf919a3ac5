SELECT year(date)::INT AS year, q_flag,
       CASE q_flag
           WHEN 'D' THEN 'duplicate' WHEN 'G' THEN 'gap' WHEN 'I' THEN 'internal consistency'
           WHEN 'K' THEN 'streak' WHEN 'L' THEN 'multiday length' WHEN 'M' THEN 'mega consistency'
           WHEN 'N' THEN 'naught' WHEN 'O' THEN 'climatological outlier'
           WHEN 'R' THEN 'lagged range' WHEN 'S' THEN 'spatial consistency'
           WHEN 'T' THEN 'temporal consistency' WHEN 'W' THEN 'too warm for snow'
           WHEN 'X' THEN 'bounds' WHEN 'Z' THEN 'investigation' ELSE coalesce(q_flag, 'passed')
       END AS meaning,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY year(date)) AS share
FROM weather
WHERE date IS NOT NULL
GROUP BY year(date), q_flag
