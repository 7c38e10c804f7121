-- The result for a single batch, in which no event can be late.
-- uses: follow_events, code_contributions
WITH taken AS (
    SELECT 'follows' AS graph, month_idx, source, target, created_at FROM follow_events WHERE month_idx >= 0
    UNION ALL
    SELECT 'contributions', month_idx, login, repo, created_at FROM code_contributions WHERE month_idx >= 0
)
SELECT graph, month_idx, source, target, count(*) AS n_events, min(created_at) AS first_at,
    timezone('UTC', TIMESTAMP '2011-02-13' + to_months(month_idx + 1)) <= (SELECT max(created_at) FROM taken) AS closed,
    CAST(0 AS BIGINT) AS n_late
FROM taken
GROUP BY graph, month_idx, source, target
