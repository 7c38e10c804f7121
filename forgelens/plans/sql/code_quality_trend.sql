-- uses: javascript_pushes, measured_files
WITH commits AS (
    SELECT repository_url, sha1, pushed_at, CAST(sum(file.aggregate.sloc) AS BIGINT) AS sloc,
        sum(file.aggregate.sloc * file.maintainability) / sum(file.aggregate.sloc) AS maintainability
    FROM (SELECT repository_url, sha1, min(created_at) AS pushed_at FROM javascript_pushes GROUP BY ALL)
    JOIN measured_files USING (repository_url, sha1)
    WHERE pushed_at IS NOT NULL AND file.aggregate.sloc > 0 AND isfinite(file.maintainability)
    GROUP BY repository_url, sha1, pushed_at
)
SELECT repository_url, sha1, pushed_at, sloc, lag(sloc) OVER history AS previous_sloc,
    maintainability, lag(maintainability) OVER history AS previous_maintainability
FROM commits
WINDOW history AS (PARTITION BY repository_url ORDER BY pushed_at, sha1)
