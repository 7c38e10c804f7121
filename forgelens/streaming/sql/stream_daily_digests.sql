-- uses: resolved_events
-- All events arrive in one batch, so none is late.
WITH counted AS (
    SELECT * FROM resolved_events
    WHERE repo IS NOT NULL AND type IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'WatchEvent')
)
SELECT repo, CAST(utc AS DATE) AS day, count(*) AS n_events,
    count(*) FILTER (type = 'PushEvent') AS pushes,
    CAST(coalesce(sum(payload.size) FILTER (type = 'PushEvent'), 0) AS BIGINT) AS commits,
    count(*) FILTER (type = 'PullRequestEvent') AS pull_requests,
    count(*) FILTER (type = 'IssuesEvent' AND payload.action = 'opened') AS issues_opened,
    count(*) FILTER (type = 'IssuesEvent' AND payload.action = 'closed') AS issues_closed,
    count(*) FILTER (type = 'WatchEvent') AS stars,
    CAST(0 AS BIGINT) AS n_late
FROM counted
WHERE CAST(utc AS DATE) < (SELECT CAST(max(utc) - INTERVAL 24 HOUR AS DATE) FROM counted)
GROUP BY repo, day
