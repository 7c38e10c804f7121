-- uses: resolved_events
WITH monthly AS (
    SELECT repository.url AS repository_url, month_idx, last(repository.stargazers ORDER BY created_at, event_id) AS stars,
        count(*) FILTER (type = 'WatchEvent') AS watch_events
    FROM resolved_events
    WHERE month_idx >= 0 AND repository.url IS NOT NULL AND repository.stargazers IS NOT NULL
    GROUP BY ALL
)
SELECT repository_url, month_idx, stars, stars - lag(stars) OVER (PARTITION BY repository_url ORDER BY month_idx) AS gain,
    watch_events
FROM monthly
