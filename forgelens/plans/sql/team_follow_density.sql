-- uses: code_contributions, follow_events
WITH members AS (
    SELECT DISTINCT login, repo FROM code_contributions
), links AS (
    SELECT a.repo, count(*) AS links
    FROM (SELECT DISTINCT source, target FROM follow_events WHERE source <> target)
    JOIN members a ON a.login = source JOIN members b ON b.login = target AND b.repo = a.repo
    GROUP BY a.repo
)
SELECT repo, team_size, coalesce(links, 0) AS follow_links, coalesce(links, 0) / (team_size * (team_size - 1)) AS density
FROM (SELECT repo, count(*) AS team_size FROM members GROUP BY repo) LEFT JOIN links USING (repo)
WHERE team_size >= 2
