-- uses: resolved_events
SELECT repo, month_idx, count(*) AS push_count, CAST(coalesce(sum(payload.size), 0) AS BIGINT) AS commit_count,
    max(created_at) AS last_push_at
FROM resolved_events
WHERE type = 'PushEvent' AND repo IS NOT NULL AND month_idx >= 0
GROUP BY repo, month_idx
