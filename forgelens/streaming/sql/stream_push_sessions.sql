-- uses: dated_pushes
WITH gaps AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY login ORDER BY micros) AS gap FROM dated_pushes
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY login ORDER BY micros) AS session FROM gaps
)
SELECT login, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS pushes,
    CAST(coalesce(sum(payload.size), 0) AS BIGINT) AS commits
FROM numbered
GROUP BY login, session
