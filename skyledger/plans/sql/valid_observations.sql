SELECT station_id, date, element, data_value,
       CASE WHEN element IN ('TMAX', 'TMIN', 'PRCP') THEN data_value / 10
            WHEN element IN ('SNOW', 'SNWD') THEN data_value END AS measure,
       CASE WHEN element IN ('TMAX', 'TMIN') THEN 'degC'
            WHEN element IN ('PRCP', 'SNOW', 'SNWD') THEN 'mm' END AS unit
FROM usable
WHERE element IS NOT NULL
