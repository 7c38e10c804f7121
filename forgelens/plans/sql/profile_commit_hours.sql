-- uses: resolved_events, latest_profiles
SELECT user_name, hour, timezone
FROM (SELECT DISTINCT login AS user_name FROM resolved_events WHERE type = 'PushEvent' AND login IS NOT NULL)
LEFT JOIN (
    SELECT user_name, CAST(list_position(counts, list_max(counts)) - 1 AS INT) AS hour, timezone
    FROM (SELECT *, [entry.day FOR entry IN usage.events IF entry.type = 'PushEvent'][-1] AS counts FROM latest_profiles)
    WHERE list_max(counts) IS NOT NULL
) USING (user_name)
