SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY country_code) AS share
FROM (
    SELECT country_code,
           CASE s_flag
               WHEN '0' THEN 'US COOP' WHEN 'A' THEN 'ASOS' WHEN 'B' THEN 'ASOS'
               WHEN 'C' THEN 'Environment Canada' WHEN 'E' THEN 'ECA&D' WHEN 'G' THEN 'GCOS'
               WHEN 'M' THEN 'METAR' WHEN 'N' THEN 'CoCoRaHS' WHEN 'R' THEN 'NCEI Reference Network'
               WHEN 'S' THEN 'Global Summary of Day' ELSE coalesce(s_flag, 'blank')
           END AS source,
           count(*) AS n_rows, count(DISTINCT station_id) AS n_stations
    FROM weather JOIN stations USING (station_id)
    GROUP BY ALL)
