-- uses: repo_participants, developer_attributes
SELECT repo, 'https://forge.example/' || repo AS repository_url, count(*) AS team_size,
    avg(COLUMNS(d.* EXCLUDE (login, usual_hour))) AS "average_\0"
FROM repo_participants LEFT JOIN developer_attributes d USING (login)
GROUP BY repo
