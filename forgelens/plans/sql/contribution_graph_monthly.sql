-- uses: code_contributions
SELECT login, repo, min(created_at) AS start_at, min(month_idx) AS month_idx,
    CAST(coalesce(sum(payload.size) FILTER (type = 'PushEvent'), 0) AS BIGINT) AS weight
FROM code_contributions
WHERE month_idx >= 0
GROUP BY login, repo
