-- uses: page_facts
SELECT web_opened_author AS opened_by, web_closed_author AS closed_by, count(*) AS n_issues,
    count(*) FILTER (days >= 0) AS n_timed, median(days) FILTER (days >= 0) AS median_days,
    max(web_closed_date) AS last_closed_at
FROM (
    SELECT p.*, (epoch_us(web_closed_date) - epoch_us(web_start_date)) / 86400e6 AS days
    FROM archive_events e JOIN page_facts p ON p.url = e.url
    WHERE type = 'IssuesEvent' AND payload_issue IS NOT NULL
        AND web_opened_author IS NOT NULL AND web_closed_author IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payload_issue ORDER BY created_at NULLS LAST, event_id) = 1
)
GROUP BY opened_by, closed_by
