-- The cells of every CSV data record whose quoted cells all close.
WITH cut AS (
    SELECT record_id, kind, raw_text, CASE kind WHEN 'repositories' THEN ';' ELSE ',' END AS sep,
        regexp_extract_all(raw_text || sep, '("(?:[^"]|"")*"|[^"' || sep || '][^' || sep || ']*|)' || sep, 1) AS raw_cells
    FROM csv_records
    WHERE record_no > 1
)
SELECT record_id, kind,
    [nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '') FOR cell IN raw_cells] AS cells
FROM cut
WHERE list_sum([length(cell) + 1 FOR cell IN raw_cells]) = length(raw_text) + 1
