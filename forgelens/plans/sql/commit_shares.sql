-- uses: code_contributions
WITH counts AS (
    SELECT login, repo, split_part(repo, '/', 1) AS owner, count(*) AS pushes,
        CAST(coalesce(sum(payload.size), 0) AS BIGINT) AS commits
    FROM code_contributions WHERE type = 'PushEvent' GROUP BY login, repo
)
SELECT *, CAST(sum(commits) OVER (PARTITION BY login) AS BIGINT) AS total_commits,
    commits / nullif(total_commits, 0) AS commit_share
FROM counts
