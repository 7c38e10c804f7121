-- uses: event_repo_identities
WITH last_sightings AS (
    SELECT identity, name, created_at, event_id FROM event_repo_identities WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY identity ORDER BY created_at DESC, event_id DESC) = 1
), sighted AS (
    SELECT identity,
        CASE row_number() OVER (PARTITION BY name ORDER BY created_at DESC, event_id DESC)
            WHEN 1 THEN name ELSE name || '@' || identity
        END AS last_name
    FROM last_sightings
)
SELECT name, coalesce(last_name, identity) AS current_repo,
    count(*) AS n_events, min(created_at) AS first_at, max(created_at) AS last_at
FROM event_repo_identities LEFT JOIN sighted USING (identity)
WHERE name <> current_repo
GROUP BY ALL
