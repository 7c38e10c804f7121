-- Every dated event that names a repository, with that repository's identity.
-- uses: resolved_events
WITH RECURSIVE named AS (
    SELECT event_id, created_at, type, login, payload.size, created_repo AS name, repository.id
    FROM resolved_events WHERE created_at IS NOT NULL AND created_repo IS NOT NULL
), sightings AS (
    SELECT name, created_at, arg_max(id, event_id) AS last_id, arg_min(id, event_id) AS first_id
    FROM named WHERE id IS NOT NULL GROUP BY name, created_at
), redirects AS (
    SELECT full_name AS name, regexp_extract(last(final_url ORDER BY capture_id), '[^/]+/[^/]+$') AS target
    FROM language_responses
    WHERE status = 200 AND full_name NOT IN (SELECT name FROM sightings)
    GROUP BY full_name HAVING target NOT IN ('', full_name)
), walks AS (
    SELECT name, target FROM redirects
    UNION
    SELECT walks.name, redirects.target FROM walks JOIN redirects ON redirects.name = walks.target
), traced AS (
    SELECT named.*, coalesce(target, name) AS reached
    FROM named LEFT JOIN (FROM walks WHERE target NOT IN (SELECT name FROM redirects)) USING (name)
)
SELECT t.*, coalesce(CAST(coalesce(t.id, s.last_id, f.first_id) AS VARCHAR), reached) AS identity
FROM traced t
ASOF LEFT JOIN sightings s ON s.name = t.reached AND s.created_at <= t.created_at
LEFT JOIN (SELECT name, arg_min(first_id, created_at) AS first_id FROM sightings GROUP BY name) f ON f.name = t.reached
