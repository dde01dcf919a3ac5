SELECT station_id[3:3] AS network_code,
       CASE station_id[3:3]
           WHEN '0' THEN 'unspecified' WHEN '1' THEN 'CoCoRaHS' WHEN 'C' THEN 'Cooperative'
           WHEN 'E' THEN 'ECA&D' WHEN 'M' THEN 'WMO' WHEN 'N' THEN 'national' WHEN 'R' THEN 'RAWS'
           WHEN 'S' THEN 'SNOTEL' WHEN 'W' THEN 'WBAN' ELSE 'unknown'
       END AS network,
       count(*) AS n_stations,
       count(*) FILTER (gsn_flag = 'GSN') AS n_gsn,
       count(*) FILTER (hcn_crn_flag = 'HCN') AS n_hcn,
       count(*) FILTER (hcn_crn_flag = 'CRN') AS n_crn,
       count(wmo_id) AS n_wmo
FROM stations
GROUP BY ALL
