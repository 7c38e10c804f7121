-- uses: resolved_events
WITH steps AS (
    SELECT * FROM resolved_events WHERE issue IS NOT NULL AND login IS NOT NULL AND created_at IS NOT NULL
), openings AS (
    SELECT issue, repo, created_at AS opened_at, login AS opened_by
    FROM steps WHERE type = 'IssuesEvent' AND payload.action = 'opened'
    QUALIFY row_number() OVER (PARTITION BY issue ORDER BY created_at, event_id) = 1
), reactions AS (
    SELECT issue, created_at, event_id, login, if(type = 'IssuesEvent', 'closed', 'comment') AS kind
    FROM steps WHERE type = 'IssueCommentEvent' OR type = 'IssuesEvent' AND payload.action = 'closed'
)
SELECT o.issue, repo, opened_at, opened_by, min(created_at) AS responded_at,
    first(login ORDER BY created_at, event_id) AS responded_by, first(kind ORDER BY created_at, event_id) AS response_kind,
    (epoch_us(responded_at) - epoch_us(opened_at)) / 3600e6 AS wait_hours, count(DISTINCT login) AS n_responders
FROM openings o LEFT JOIN reactions r ON r.issue = o.issue AND created_at >= opened_at AND login <> opened_by
GROUP BY o.issue, repo, opened_at, opened_by
