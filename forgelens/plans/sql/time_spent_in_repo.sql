-- uses: dated_pushes
SELECT login, repo, (max(micros) - min(micros)) / 1e6 AS span_seconds, 1 + count(*) FILTER (gap > 1800) AS n_sessions,
    coalesce(sum(gap) FILTER (gap <= 1800), 0) AS active_seconds
FROM (SELECT *, (micros - lag(micros) OVER (PARTITION BY login, repo ORDER BY micros)) / 1e6 AS gap FROM dated_pushes)
WHERE repo IS NOT NULL
GROUP BY login, repo
