-- One row per usable event CSV record and column of its kind.
-- uses: csv_cells
WITH kinds (kind, header) AS (VALUES
    ('team-adds', 'created_at,actor,actor.login,actor_attributes.login,repository.url,repo.url,payload.repository.url'),
    ('member-adds', 'created_at,payload.member,payload.member.login,repository.url,payload.repository.url,repo.url'),
    ('created', 'type,payload.object,payload.ref_type,repository.url,repo.url,created_at'),
    ('pulls', 'actor.login,created_at,payload.actor,head.repo.url,repo.url'),
    ('follows', 'actor,created_at,actor.login,actor_attributes.login,payload.target.login,target.login,'
        || 'payload.target.followers,target.followers,payload.target.repos,target.repos'),
    ('issues', 'actor,created_at,actor.login,payload.actor,actor_attributes.login,repo.url,repository.url'),
    ('pushes', 'created_at,actor.login,payload.actor,actor_attributes.login,repository.url,repo.url')
)
SELECT record_id, kind, len(cells) < len(string_split(header, ',')) AS is_short,
    unnest(string_split(header, ',')) AS column_name, unnest(cells) AS value
FROM csv_cells JOIN kinds USING (kind)
WHERE len(cells) <= len(string_split(header, ','))
