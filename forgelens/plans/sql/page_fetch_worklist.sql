SELECT url, count(*) AS n_events,
    (SELECT count(DISTINCT capture_id) FROM issue_pages p WHERE p.url = e.url) AS n_attempts,
    (SELECT arg_max(status, capture_id) FROM issue_pages p WHERE p.url = e.url) AS last_status,
    (row_number() OVER (ORDER BY url) - 1) // 100 AS batch
FROM archive_events e
WHERE type = 'IssuesEvent' AND url IS NOT NULL AND url NOT IN (SELECT url FROM issue_pages WHERE status = 200)
GROUP BY url
