-- uses: resolved_events
WITH arrivals AS (
    SELECT repo, 'contributor' AS role, min(month_idx) AS month_idx FROM resolved_events
    WHERE type IN ('PushEvent', 'IssuesEvent', 'PullRequestEvent', 'GollumEvent') AND login IS NOT NULL AND month_idx >= 0
    GROUP BY repo, login
    UNION ALL
    SELECT repo, 'collaborator', min(month_idx) FROM resolved_events
    WHERE type = 'MemberEvent' AND member IS NOT NULL AND month_idx >= 0
    GROUP BY repo, member
), monthly AS (
    SELECT repo, month_idx, count(*) FILTER (role = 'contributor') AS new_contributors,
        count(*) FILTER (role = 'collaborator') AS new_collaborators
    FROM arrivals WHERE repo IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(new_contributors) OVER so_far AS BIGINT) AS contributors,
    CAST(sum(new_collaborators) OVER so_far AS BIGINT) AS collaborators
FROM monthly
WINDOW so_far AS (PARTITION BY repo ORDER BY month_idx)
