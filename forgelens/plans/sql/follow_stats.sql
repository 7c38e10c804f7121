-- uses: follow_events
WITH outgoing AS (
    SELECT source AS login, count(DISTINCT target) AS n_out, max(created_at) AS following_date
    FROM follow_events WHERE created_at IS NOT NULL GROUP BY source
), incoming AS (
    SELECT target AS login, count(DISTINCT source) AS n_in, max(created_at) AS followers_date,
        last(followed ORDER BY created_at, event_id) AS reported
    FROM follow_events WHERE created_at IS NOT NULL GROUP BY target
)
SELECT login, coalesce(n_out, 0) AS following, coalesce(n_in, 0) AS followers,
    reported.followers AS reported_followers, reported.repos AS reported_repos, following_date, followers_date
FROM outgoing FULL JOIN incoming USING (login)
