-- uses: issue_durations, issue_label_groups
WITH grouped AS (
    SELECT duration_us / 86400e6 AS duration, closed, unnest(CASE
        WHEN bug AND feature THEN ['bug', 'feature'] WHEN bug THEN ['bug'] WHEN feature THEN ['feature'] ELSE ['other']
    END) AS label_group
    FROM issue_durations LEFT JOIN issue_label_groups USING (issue)
), steps AS (
    SELECT label_group, duration, count(*) FILTER (closed) AS d,
        sum(count(*)) OVER (PARTITION BY label_group ORDER BY duration DESC) AS n
    FROM grouped GROUP BY label_group, duration
)
SELECT label_group, days, CAST(max(n) FILTER (duration >= days) AS BIGINT) AS n_risk,
    coalesce(product(1 - d / n) FILTER (duration <= days), 1) AS survival
FROM (SELECT *, unnest([1, 2, 3, 7, 30, 100, 365]) AS days FROM steps)
GROUP BY label_group, days
HAVING max(duration) >= days
