-- uses: follow_graph_monthly
WITH RECURSIVE edges AS (
    SELECT source, target, start_at FROM follow_graph_monthly WHERE source <> target
), most_followed AS (
    SELECT target AS hub FROM edges GROUP BY target ORDER BY count(*) DESC, target LIMIT 1
), chains AS (
    SELECT source AS login, start_at AS reached_at FROM edges JOIN most_followed ON target = hub
    UNION
    SELECT source, start_at FROM chains JOIN edges ON target = login AND start_at >= reached_at
)
SELECT login, hub, login = hub OR count(reached_at) > 0 AS reached, min(reached_at) FILTER (login <> hub) AS reached_at
FROM (SELECT source AS login FROM edges UNION SELECT target FROM edges) LEFT JOIN chains USING (login), most_followed
GROUP BY login, hub
