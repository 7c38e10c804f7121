-- uses: issue_states
WITH listed AS (
    SELECT payload_issue AS issue, repository_owner, repository_url, repository_name
    FROM archive_events JOIN tracked_repos ON repository_url = repository.url
    WHERE type = 'IssuesEvent' AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payload_issue ORDER BY list_id) = 1
)
SELECT issue, repository_owner, repository_url, repository_name, status, n_events, opened_at, closed_at,
    round(micros / 600000) / 100 AS diff_in_minutes,
    round(micros / 36000000) / 100 AS diff_in_hours,
    round(micros / 864000000) / 100 AS diff_in_days
FROM (SELECT *, epoch_us(closed_at) - epoch_us(opened_at) AS micros FROM issue_states WHERE exportable)
JOIN listed USING (issue)
