-- uses: resolved_events
SELECT login AS user_name, count(*) AS n_events,
    (SELECT count(DISTINCT capture_id) FROM usage_profiles p WHERE p.user_name = e.login) AS n_attempts,
    (SELECT arg_max(status, capture_id) FROM usage_profiles p WHERE p.user_name = e.login) AS last_status,
    (row_number() OVER (ORDER BY login) - 1) // 1000 AS batch
FROM resolved_events e
WHERE type = 'PushEvent' AND login IS NOT NULL AND login NOT IN (SELECT p.user_name FROM usage_profiles p WHERE status = 200)
GROUP BY login
