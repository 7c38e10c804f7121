-- uses: issue_lifecycles
WITH seconds AS (
    SELECT epoch_us(opened_at) / 1e6 AS opened, epoch_us(closed_at) / 1e6 AS closed,
        coalesce(closed, epoch(TIMESTAMP '2014-01-01')) AS filled
    FROM issue_lifecycles
), measured AS (
    SELECT 'opened_at' AS name, opened AS value FROM seconds
    UNION ALL SELECT 'closed_at', filled FROM seconds
    UNION ALL SELECT 'closed_at_closed_only', closed FROM seconds WHERE closed IS NOT NULL
    UNION ALL SELECT 'diff_days', (filled - opened) / 86400 FROM seconds
)
SELECT measure, count(value) AS n, count(name) - count(value) AS n_null, min(value) AS minimum,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, avg(value) AS mean,
    quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM (SELECT unnest(['opened_at', 'closed_at', 'closed_at_closed_only', 'diff_days']) AS measure)
LEFT JOIN measured ON name = measure
GROUP BY measure
