-- uses: code_contributions
WITH members AS (
    SELECT login, repo, count(*) OVER (PARTITION BY login) AS repos FROM code_contributions GROUP BY login, repo
)
SELECT a.login AS login_a, b.login AS login_b, count(*) AS shared_repos, count(*) / (a.repos + b.repos - count(*)) AS jaccard
FROM members a JOIN members b ON a.repo = b.repo AND a.login < b.login
GROUP BY a.login, b.login, a.repos, b.repos
HAVING count(*) >= 2
