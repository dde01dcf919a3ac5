SELECT trim(line[1:2], ' ') AS state_code, trim(line[3:65], ' ') AS state FROM state_lines
