-- uses: issue_lifecycles_enriched
WITH durations AS (
    SELECT closed_at IS NOT NULL AS closed,
        (coalesce(epoch_us(closed_at), epoch_us(TIMESTAMP '2014-01-01')) - epoch_us(opened_at)) / 86400e6 AS duration
    FROM issue_lifecycles_enriched WHERE duration >= 0
), steps AS (
    SELECT duration, count(*) FILTER (closed) AS d, sum(count(*)) OVER (ORDER BY duration DESC) AS n
    FROM durations GROUP BY duration
), points AS (
    SELECT days, CAST(max(n) FILTER (duration >= days) AS BIGINT) AS n_risk,
        CAST(coalesce(sum(d) FILTER (duration > since AND duration <= days), 0) AS BIGINT) AS n_event,
        coalesce(product(1 - d / n) FILTER (duration <= days), 1) AS survival,
        CASE WHEN survival > 0 THEN sqrt(coalesce(sum(d / n / (n - d)) FILTER (duration <= days), 0)) END AS spread
    FROM (SELECT *, unnest([1, 2, 3, 10, 50, 100, 365]) AS days, unnest([-1, 1, 2, 3, 10, 50, 100]) AS since FROM steps)
    GROUP BY days
)
SELECT * EXCLUDE (spread), survival * spread AS std_err, survival / exp(1.959964 * spread) AS ci_lower,
    CASE WHEN survival > 0 THEN least(survival * exp(1.959964 * spread), 1) END AS ci_upper
FROM points
WHERE n_risk > 0
