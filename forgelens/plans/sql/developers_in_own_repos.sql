-- uses: repo_participants
SELECT owner, count(DISTINCT repo) AS n_repos, count(*) AS developers FROM repo_participants GROUP BY owner
