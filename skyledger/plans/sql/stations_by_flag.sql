SELECT coalesce(nullif(gsn_flag, ''), 'none') AS gsn_flag,
       coalesce(nullif(hcn_crn_flag, ''), 'none') AS hcn_crn_flag,
       count(*) AS n_stations
FROM stations
GROUP BY 1, 2
