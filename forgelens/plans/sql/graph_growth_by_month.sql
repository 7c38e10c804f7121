-- uses: follow_graph_monthly, contribution_graph_monthly
WITH edges AS (
    SELECT 'follows' AS graph, [source, target] AS ends, month_idx FROM follow_graph_monthly
    UNION ALL
    SELECT 'contributions', ['developer ' || login, 'repo ' || repo], month_idx FROM contribution_graph_monthly
), nodes AS (
    SELECT graph, min(month_idx) AS month_idx FROM (SELECT *, unnest(ends) AS node FROM edges) GROUP BY graph, node
)
SELECT graph, month_idx,
    (SELECT count(*) FROM nodes n WHERE n.graph = p.graph AND n.month_idx = p.month_idx) AS new_nodes,
    (SELECT count(*) FROM edges e WHERE e.graph = p.graph AND e.month_idx = p.month_idx) AS new_edges,
    (SELECT count(*) FROM nodes n WHERE n.graph = p.graph AND n.month_idx <= p.month_idx) AS total_nodes,
    (SELECT count(*) FROM edges e WHERE e.graph = p.graph AND e.month_idx <= p.month_idx) AS total_edges
FROM (SELECT graph, CAST(unnest(range(max(month_idx) + 1)) AS INT) AS month_idx FROM edges GROUP BY graph) p
