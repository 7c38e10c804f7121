WITH sightings AS (
    SELECT repository.id AS repository_id, repository.url AS repository_url, created_at, event_id,
        repository.url IS DISTINCT FROM lag(repository.url) OVER (PARTITION BY repository.id ORDER BY created_at, event_id)
            AS starts_run
    FROM archive_events
    WHERE created_at IS NOT NULL AND repository.id IS NOT NULL AND repository.url IS NOT NULL
), numbered AS (
    SELECT *, CAST(count(*) FILTER (starts_run) OVER (PARTITION BY repository_id ORDER BY created_at, event_id) AS INT) AS version
    FROM sightings
)
SELECT repository_id, version, repository_url, min(created_at) AS valid_from,
    lead(min(created_at)) OVER (PARTITION BY repository_id ORDER BY version) AS valid_to, count(*) AS n_events
FROM numbered
GROUP BY repository_id, version, repository_url
