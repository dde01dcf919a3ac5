SELECT station_id, date, high, median(high::DOUBLE) OVER cell AS cell_median,
       count(*) OVER cell AS n_stations
FROM highs JOIN located USING (station_id)
WINDOW cell AS (PARTITION BY floor(latitude)::INT, floor(longitude)::INT, date)
QUALIFY n_stations >= 3 AND abs(high - cell_median) > 100
