-- uses: follow_events
WITH edges AS (
    SELECT DISTINCT source, target FROM follow_events WHERE source <> target
), adjacent AS (
    SELECT source AS login, target AS other, count(*) AS directions
    FROM (SELECT * FROM edges UNION ALL SELECT target, source FROM edges) GROUP BY ALL
), corners AS (
    SELECT a.login, count(*) AS closed
    FROM adjacent a JOIN adjacent b ON b.login = a.login AND a.other < b.other
    JOIN adjacent c ON c.login = a.other AND c.other = b.other
    GROUP BY a.login
)
SELECT login, count(*) AS degree, count(*) FILTER (directions = 2) AS mutual, coalesce(closed, 0) AS triangles,
    coalesce(closed / (count(*) * (count(*) - 1) / 2), 0) AS clustering
FROM adjacent LEFT JOIN corners USING (login)
GROUP BY login, closed
