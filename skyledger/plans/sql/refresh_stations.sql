SELECT trim(line[1:11], ' ') AS station_id, trim(line[1:2], ' ') AS country_code,
       line[13:20]::DOUBLE AS latitude, line[22:30]::DOUBLE AS longitude,
       line[32:37]::DOUBLE AS elevation, trim(line[39:40], ' ') AS state_code,
       trim(line[42:71], ' ') AS station_name, trim(line[73:75], ' ') AS gsn_flag,
       trim(line[77:79], ' ') AS hcn_crn_flag,
       CASE WHEN regexp_full_match(line[81:85], ' *[+-]?[0-9]+ *') THEN line[81:85]::INT END
           AS wmo_id
FROM good_station_lines
