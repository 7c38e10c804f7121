-- uses: resolved_events
SELECT created_repo AS repo, split_part(created_repo, '/', 1) AS owner, max(created_at) AS created_at,
    count(DISTINCT created_at) AS n_creations
FROM resolved_events
WHERE type = 'CreateEvent' AND created_at IS NOT NULL AND created_repo IS NOT NULL AND payload IS NOT NULL
    AND coalesce(payload.object, payload.ref_type, 'repository') = 'repository'
GROUP BY created_repo
