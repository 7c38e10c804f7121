-- uses: resolved_events
SELECT month_idx, coalesce(type, 'unknown') AS type,
    timezone('UTC', TIMESTAMP '2011-02-12' + to_months(month_idx)) AS window_start,
    timezone('UTC', TIMESTAMP '2011-02-12' + to_months(month_idx + 1)) AS window_end,
    count(*) AS n_events, max(created_at) AS latest_at
FROM resolved_events
WHERE month_idx >= 0
GROUP BY 1, 2
