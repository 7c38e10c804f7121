-- Per usable record the distinct values that each merge meets.
-- uses: event_csv_values, event_csv_times
WITH cleaned AS (
    SELECT record_id, kind, is_short, column_name, instant, nullif(CASE
        WHEN column_name LIKE '%.url' THEN replace(replace(replace(replace(value,
            'https://forge.example/', ''), 'https://api.forge.example/repos/', ''),
            'https://api.forge.test/repos/', ''), 'https://api.forge.example/', '')
        WHEN value NOT LIKE '%,%' THEN value
        WHEN column_name = 'payload.member' THEN CASE WHEN json_valid(value) THEN json_extract_string(value, '$.login') END
        WHEN column_name = 'actor' AND kind = 'follows' THEN trim(split_part(split_part(value, ':', 4), ',', 1), ' ')
        ELSE value
    END, '') AS text
    FROM event_csv_values LEFT JOIN event_csv_times USING (value)
)
SELECT record_id, kind, is_short,
    max(instant) FILTER (column_name = 'created_at') AS created_at,
    list_sort(list_distinct(list(text) FILTER (column_name LIKE '%actor%' OR column_name LIKE '%member%'))) AS username,
    list_sort(list_distinct(list(text) FILTER (column_name LIKE '%.url'))) AS repository,
    list_sort(list_distinct(list(text) FILTER (column_name IN ('payload.object', 'payload.ref_type')))) AS object,
    list_sort(list_distinct(list(text) FILTER (column_name LIKE '%target.login'))) AS target,
    list_sort(list_distinct(list(text) FILTER (column_name LIKE '%target.followers'))) AS target_followers,
    list_sort(list_distinct(list(text) FILTER (column_name LIKE '%target.repos'))) AS target_repos
FROM cleaned
GROUP BY ALL
