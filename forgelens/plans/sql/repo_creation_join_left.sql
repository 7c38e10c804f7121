-- uses: normalize_event_csvs
SELECT a.record_id, a.kind, a.created_at, a.username, a.repository,
    c.created_at AS repo_created_at, c.record_id IS NOT NULL AS has_creation
FROM normalize_event_csvs a
LEFT JOIN normalize_event_csvs c ON c.repository = a.repository AND c.kind = 'created' AND c.object = 'repository'
WHERE a.kind IN ('member-adds', 'pulls', 'issues', 'pushes')
