SELECT element, m_flag,
       CASE m_flag
           WHEN 'B' THEN 'two 12-hour totals' WHEN 'D' THEN 'four 6-hour totals'
           WHEN 'H' THEN 'hourly extreme or average' WHEN 'K' THEN 'from knots'
           WHEN 'L' THEN 'lagged' WHEN 'O' THEN 'from oktas' WHEN 'P' THEN 'presumed zero'
           WHEN 'T' THEN 'trace' WHEN 'W' THEN 'from WBAN code' ELSE coalesce(m_flag, 'none')
       END AS meaning,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY element) AS share
FROM weather
GROUP BY element, m_flag
