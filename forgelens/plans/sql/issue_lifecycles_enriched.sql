-- uses: issue_lifecycles, page_facts
WITH filled AS (
    SELECT issue, repository_owner, repository_url, repository_name,
        CASE WHEN l.closed_at IS NULL AND web_closed_date IS NOT NULL THEN 'closed' ELSE l.status END AS status,
        web_opened_author AS opened_by, web_closed_author AS closed_by,
        coalesce(l.opened_at, web_start_date) AS opened_at, coalesce(l.closed_at, web_closed_date) AS closed_at
    FROM issue_lifecycles l JOIN issue_states USING (issue) LEFT JOIN page_facts USING (url)
)
SELECT * EXCLUDE (micros),
    round(micros / 600000) / 100 AS diff_in_minutes,
    round(micros / 36000000) / 100 AS diff_in_hours,
    round(micros / 864000000) / 100 AS diff_in_days
FROM (SELECT *, epoch_us(closed_at) - epoch_us(opened_at) AS micros FROM filled)
