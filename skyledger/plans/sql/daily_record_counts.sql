SELECT year(date)::INT AS year, element, count(*) AS n_contests,
       count(*) FILTER (beats_all) AS n_records, sum(1 / (n_earlier + 1)) AS n_expected
FROM (
    SELECT new.station_id, new.element, new.date, count(*) AS n_earlier,
           bool_and(CASE new.element WHEN 'TMAX' THEN new.day_value > old.day_value
                                     ELSE new.day_value < old.day_value END) AS beats_all
    FROM day_values new JOIN day_values old
        ON old.station_id = new.station_id AND old.element = new.element
       AND strftime(old.date, '%m%d') = strftime(new.date, '%m%d') AND old.date < new.date
    WHERE new.element IN ('TMAX', 'TMIN')
    GROUP BY ALL)
GROUP BY ALL
