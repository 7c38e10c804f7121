-- uses: touched_extensions
WITH counts AS (
    SELECT login, repo, extension, count(*) AS pushes, CAST(coalesce(sum(size), 0) AS BIGINT) AS commits
    FROM (SELECT DISTINCT * FROM touched_extensions WHERE repo IS NOT NULL) GROUP BY ALL
)
SELECT *, CAST(sum(commits) OVER (PARTITION BY login, extension) AS BIGINT) AS skill_commits,
    commits / nullif(skill_commits, 0) AS repo_share
FROM counts
