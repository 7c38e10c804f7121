-- uses: resolved_events
SELECT repo, split_part(repo, '/', 1) AS owner, count(*) AS push_count,
    CAST(coalesce(sum(payload.size), 0) AS BIGINT) AS commit_count
FROM resolved_events
WHERE type = 'PushEvent' AND repo IS NOT NULL
GROUP BY repo
