-- uses: repo_participants
SELECT login, count(*) FILTER (owner <> login) AS foreign_contributions FROM repo_participants GROUP BY login
