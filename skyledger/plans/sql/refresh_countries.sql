SELECT trim(line[1:2], ' ') AS country_code, trim(line[3:65], ' ') AS country FROM country_lines
