-- uses: code_contributions, follow_events
SELECT login, repo, joined_at, count(DISTINCT source) AS followers_seen,
    last(followed.followers ORDER BY created_at, event_id) AS reported_followers
FROM (SELECT login, repo, min(created_at) AS joined_at FROM code_contributions WHERE created_at IS NOT NULL GROUP BY ALL)
LEFT JOIN follow_events ON target = login AND created_at <= joined_at
GROUP BY login, repo, joined_at
