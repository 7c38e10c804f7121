-- uses: developer_attributes
WITH cells AS (
    UNPIVOT (SELECT login, round(CAST(COLUMNS(* EXCLUDE (login, usual_hour)) AS DOUBLE), 6) FROM developer_attributes)
    ON COLUMNS(* EXCLUDE login) INTO NAME dimension VALUE amount
), dimensions AS (
    SELECT unnest(json_keys(to_json(d))) AS dimension
    FROM (SELECT count(COLUMNS(* EXCLUDE (login, usual_hour))) FROM developer_attributes) d
), ranked AS (
    SELECT a.dimension AS dimension_a, b.dimension AS dimension_b,
        (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a, (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
    FROM cells a JOIN cells b ON a.login = b.login AND a.dimension < b.dimension
    WINDOW by_a AS (PARTITION BY a.dimension, b.dimension ORDER BY a.amount),
        by_b AS (PARTITION BY a.dimension, b.dimension ORDER BY b.amount)
)
SELECT a.dimension AS dimension_a, b.dimension AS dimension_b, count(rank_a) AS n,
    CASE WHEN count(DISTINCT rank_a) > 1 AND count(DISTINCT rank_b) > 1 THEN corr(rank_a, rank_b) END AS correlation
FROM dimensions a
JOIN dimensions b ON a.dimension < b.dimension
LEFT JOIN ranked ON ranked.dimension_a = a.dimension AND ranked.dimension_b = b.dimension
GROUP BY 1, 2
