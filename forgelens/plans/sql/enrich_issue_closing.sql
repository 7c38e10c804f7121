-- uses: page_facts
SELECT event_id, p.url IS NOT NULL AS web_fetched, web_closed_date, web_closed_author
FROM archive_events e LEFT JOIN page_facts p ON p.url = e.url
WHERE type = 'IssuesEvent'
