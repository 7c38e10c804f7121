-- uses: event_csv_values, event_csv_times
SELECT kind, column_name, count(*) AS n_records, count(*) - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
    CASE
        WHEN count(value) = 0 THEN 'empty'
        WHEN count(instant) = count(value) THEN 'time'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'integer'
        ELSE 'text'
    END AS value_type
FROM event_csv_values LEFT JOIN event_csv_times USING (value)
GROUP BY kind, column_name
