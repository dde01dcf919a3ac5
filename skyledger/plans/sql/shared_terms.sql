-- Terms that several statements use. Each statement is run after this clause.
WITH usable AS (
    SELECT * FROM weather
    WHERE station_id IS NOT NULL AND date IS NOT NULL AND data_value IS NOT NULL AND q_flag IS NULL
),
usable_core AS (
    SELECT * FROM usable WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')
),
day_values AS (
    SELECT station_id, element, date,
           CASE element WHEN 'TMIN' THEN min(data_value) ELSE max(data_value) END AS day_value
    FROM usable_core
    GROUP BY station_id, element, date
),
highs AS (
    SELECT station_id, date, day_value AS high FROM day_values WHERE element = 'TMAX'
),
full_years AS (
    SELECT station_id, year(date)::INT AS year, avg(high) / 10 AS mean_c
    FROM highs
    GROUP BY ALL
    HAVING count(*) >= 300
),
us_states AS (
    SELECT * FROM states
    WHERE state_code IN (
        'AK', 'AL', 'AR', 'AZ', 'CA', 'CO', 'CT', 'DE', 'FL', 'GA', 'HI', 'IA', 'ID', 'IL', 'IN',
        'KS', 'KY', 'LA', 'MA', 'MD', 'ME', 'MI', 'MN', 'MO', 'MS', 'MT', 'NC', 'ND', 'NE', 'NH',
        'NJ', 'NM', 'NV', 'NY', 'OH', 'OK', 'OR', 'PA', 'RI', 'SC', 'SD', 'TN', 'TX', 'UT', 'VA',
        'VT', 'WA', 'WI', 'WV', 'WY')
),
located AS (
    SELECT * FROM stations
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT isnan(latitude + longitude)
),
-- Haversine distances. Stations over half a degree of latitude apart are beyond 50 km.
distances AS (
    SELECT a.station_id, b.station_id AS other_id,
           2 * 6371000 * asin(sqrt(least(1,
               sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS metres
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
),
good_station_lines AS (
    SELECT line FROM station_lines
    WHERE regexp_full_match(
        line[13:20] || '|' || line[22:30] || '|' || line[32:37] || '|',
        '( *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *[|]){3}')
),
versions AS (
    SELECT *,
           row_number() OVER (PARTITION BY file_path ORDER BY modified_at, file_id) = 1 AS earliest,
           row_number() OVER (
               PARTITION BY file_path ORDER BY modified_at DESC, file_id DESC) = 1 AS newest
    FROM weather_files
),
delivered_text AS (
    SELECT file_id, file_path, modified_at, earliest, newest, line,
           nullif(cells[list_position(headings, 'ID')], '') AS station_id,
           nullif(cells[list_position(headings, 'DATE')], '') AS date_text,
           nullif(cells[list_position(headings, 'ELEMENT')], '') AS element,
           nullif(cells[list_position(headings, 'DATA_VALUE')], '') AS value_text,
           nullif(cells[list_position(headings, 'M_FLAG')], '') AS m_flag,
           nullif(cells[list_position(headings, 'Q_FLAG')], '') AS q_flag,
           nullif(cells[list_position(headings, 'S_FLAG')], '') AS s_flag,
           nullif(cells[list_position(headings, 'OBS_TIME')], '') AS obs_time
    FROM (
        SELECT *, string_split(line, ',') AS cells, string_split(header_line, ',') AS headings
        FROM weather_lines JOIN versions USING (file_id)
        WHERE trim(line, ' ') <> '')
),
delivered_lines AS (
    SELECT *,
           date_text IS NOT NULL AND date IS NULL AS bad_date,
           value_text IS NOT NULL AND data_value IS NULL AS bad_value
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(date_text, '[0-9]{8}') AND date_text >= '0001'
                    THEN try_strptime(date_text, '%Y%m%d')::DATE END AS date,
               CASE WHEN regexp_full_match(value_text, ' *[+-]?[0-9]+ *')
                    THEN try_cast(value_text AS BIGINT) END AS data_value
        FROM delivered_text)
),
delivered AS (
    SELECT * FROM delivered_lines WHERE NOT bad_date AND NOT bad_value
)
