-- uses: issue_durations
WITH steps AS (
    SELECT duration_us, duration_us / 86400e6 AS days, CAST(sum(count(*)) OVER (ORDER BY duration_us DESC) AS BIGINT) AS n_risk,
        count(*) FILTER (closed) AS n_event, count(*) FILTER (NOT closed) AS n_censor
    FROM issue_durations GROUP BY duration_us
), curve AS (
    SELECT *, product(1 - n_event / n_risk) OVER so_far AS survival,
        CASE WHEN n_event < n_risk THEN sqrt(sum(n_event / n_risk / (n_risk - n_event)) OVER so_far) END AS spread
    FROM steps WINDOW so_far AS (ORDER BY duration_us)
)
SELECT * EXCLUDE (spread), survival * spread AS std_err, survival / exp(1.959964 * spread) AS ci_lower,
    CASE WHEN survival > 0 THEN least(survival * exp(1.959964 * spread), 1) END AS ci_upper
FROM curve
