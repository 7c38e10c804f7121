-- uses: resolved_events, latest_profiles
SELECT user_name, hour, timezone
FROM (SELECT DISTINCT login AS user_name FROM resolved_events WHERE type = 'PushEvent' AND login IS NOT NULL)
LEFT JOIN (
    SELECT user_name, CAST(list_position(usage.day, list_max(usage.day)) - 1 AS INT) AS hour, timezone
    FROM latest_profiles WHERE list_max(usage.day) IS NOT NULL
) USING (user_name)
