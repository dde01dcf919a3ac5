WITH spaces (title, element, action) AS (
    VALUES ('Climate', 'TMIN', 'Updated'), ('Travel', 'TMAX', 'Created')
),
entries (title, kind, entry_id, content, value) AS (
    SELECT title, 'table', name, name, NULL::DOUBLE
    FROM spaces, unnest(['countries', 'states', 'stations', 'weather']) AS t(name)
    UNION SELECT 'Climate', 'question', md5(text), text, NULL
          FROM questions WHERE trim(text, ' ') <> ''
    UNION SELECT 'Travel', 'question', md5('Where is it warm?'), 'Where is it warm?', NULL
    UNION SELECT title, 'rules', md5('general'), element, NULL FROM spaces
    UNION SELECT title, 'answer', year(date)::VARCHAR, element, avg(data_value) / 10
          FROM usable JOIN spaces USING (element) GROUP BY ALL
)
SELECT entries.*, action FROM entries JOIN spaces USING (title)
