-- uses: csv_cells
SELECT 'existing' AS source, list_id AS source_id, repository_owner, repository_url, repository_name FROM tracked_repos
UNION ALL
SELECT 'file', record_id, cells[1], cells[2], cells[3] FROM csv_cells WHERE kind = 'repositories' AND len(cells) >= 3
