SELECT url AS repository_url, count(*) AS watch_events, max(created_at) AS last_watch_at,
    last(repository.stargazers ORDER BY created_at, event_id) FILTER (repository.stargazers IS NOT NULL) AS stargazers
FROM archive_events
WHERE type = 'WatchEvent' AND created_at IS NOT NULL AND url IN (SELECT t.repository_url FROM tracked_repos t)
GROUP BY url
