SELECT table_name, column_name, code, count(*) AS n_rows
FROM (
    SELECT 'weather' AS table_name, 'm_flag' AS column_name, m_flag AS code FROM weather
    WHERE NOT regexp_full_match(m_flag, '[BDHKLOPTW]?')
    UNION ALL
    SELECT 'weather', 'q_flag', q_flag FROM weather
    WHERE NOT regexp_full_match(q_flag, '[DGIKLMNORSTWXZ]?')
    UNION ALL
    SELECT 'weather', 'element', element FROM weather
    WHERE element NOT IN ('', 'PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
    UNION ALL
    SELECT 'stations', 'gsn_flag', gsn_flag FROM stations WHERE gsn_flag NOT IN ('', 'GSN')
    UNION ALL
    SELECT 'stations', 'hcn_crn_flag', hcn_crn_flag FROM stations
    WHERE hcn_crn_flag NOT IN ('', 'HCN', 'CRN'))
GROUP BY ALL
