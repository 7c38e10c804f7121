-- uses: page_facts
SELECT event_id, web_start_date, web_opened_author
FROM archive_events LEFT JOIN page_facts USING (url)
WHERE type = 'IssuesEvent'
