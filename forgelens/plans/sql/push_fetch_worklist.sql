-- uses: resolved_events
SELECT url AS push_url, count(*) AS n_events,
    (SELECT count(DISTINCT capture_id) FROM push_files p WHERE p.push_url = e.url) AS n_attempts,
    (SELECT arg_max(status, capture_id) FROM push_files p WHERE p.push_url = e.url) AS last_status,
    (row_number() OVER (ORDER BY url) - 1) // 1000 AS batch
FROM resolved_events e
WHERE type = 'PushEvent' AND login IS NOT NULL AND url IS NOT NULL
    AND url NOT IN (SELECT p.push_url FROM push_files p WHERE status = 200)
GROUP BY url
