-- uses: page_facts
SELECT event_id, url, capture_id, capture_id IS NOT NULL AS web_fetched,
    web_start_date, web_opened_author, web_closed_date, web_closed_author
FROM archive_events
LEFT JOIN (SELECT url, max(capture_id) AS capture_id FROM issue_pages WHERE status = 200 GROUP BY url) USING (url)
LEFT JOIN page_facts USING (url)
WHERE type = 'IssuesEvent'
