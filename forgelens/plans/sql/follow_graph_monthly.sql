-- uses: follow_events
SELECT source, target, min(created_at) AS start_at, min(month_idx) AS month_idx, count(*) AS n_events, 'follows' AS label
FROM follow_events
WHERE month_idx >= 0
GROUP BY source, target
