-- uses: normalize_event_csvs
SELECT a.record_id, c.record_id AS creation_record_id, a.kind, a.created_at, a.username, a.repository,
    c.created_at AS repo_created_at
FROM normalize_event_csvs a
JOIN normalize_event_csvs c ON c.repository = a.repository AND c.kind = 'created' AND c.object = 'repository'
WHERE a.kind IN ('member-adds', 'pulls', 'issues', 'pushes')
