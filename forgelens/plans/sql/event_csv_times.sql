-- The instants of all cells that are readable time texts.
-- uses: event_csv_values
SELECT DISTINCT value, TRY_CAST(regexp_replace(value, ' ([+-])', '\1') AS TIMESTAMPTZ) AS instant
FROM event_csv_values
WHERE regexp_full_match(value, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)|\d{4}/\d\d/\d\d \d\d:\d\d:\d\d [+-]\d{4}')
