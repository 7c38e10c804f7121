-- uses: resolved_events
SELECT event_id, type, month_idx, row_number() OVER (PARTITION BY type, month_idx ORDER BY created_at, event_id) AS seq,
    created_at, login, repo
FROM resolved_events
WHERE month_idx >= 0 AND type IN (
    'CreateEvent', 'PushEvent', 'PullRequestEvent', 'TeamAddEvent', 'MemberEvent', 'FollowEvent', 'IssuesEvent', 'GollumEvent'
)
