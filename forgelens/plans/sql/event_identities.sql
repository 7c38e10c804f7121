-- uses: resolved_events
SELECT event_id, type, created_at, login, repo, split_part(repo, '/', 1) AS owner, target,
    CASE
        WHEN type IS NULL THEN 'no_type'
        WHEN created_at IS NULL THEN 'no_time'
        WHEN login IS NULL THEN 'no_login'
        WHEN type = 'FollowEvent' AND target IS NULL THEN 'no_target'
        WHEN type <> 'FollowEvent' AND repo IS NULL THEN 'no_repo'
    END AS reject_reason
FROM resolved_events
