-- uses: javascript_pushes
WITH missing AS (
    SELECT repository_url, sha1, count(report_id) AS n_attempts,
        (row_number() OVER (PARTITION BY repository_url ORDER BY sha1) - 1) // 100 AS part
    FROM (SELECT DISTINCT repository_url, sha1 FROM javascript_pushes WHERE repository_url IS NOT NULL AND sha1 IS NOT NULL)
    LEFT JOIN quality_reports USING (repository_url, sha1)
    GROUP BY repository_url, sha1
    HAVING count(reports) = 0
), parts AS (
    SELECT repository_url, part, 100 // count(*) AS fitting,
        (row_number() OVER (PARTITION BY fitting ORDER BY repository_url, part) - 1) // fitting AS bundle
    FROM missing GROUP BY repository_url, part
)
SELECT repository_url, sha1, n_attempts, dense_rank() OVER (ORDER BY fitting, bundle) - 1 AS batch
FROM missing JOIN parts USING (repository_url, part)
