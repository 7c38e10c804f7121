-- uses: dated_pushes
SELECT login, count(*) AS pushes,
    (epoch_us(TIMESTAMP '2014-02-01') - min(micros)) / 86400e6 AS days_since_first,
    (epoch_us(TIMESTAMP '2014-02-01') - max(micros)) / 86400e6 AS days_since_last,
    avg(gap) AS mean_gap_seconds, median(gap) AS median_gap_seconds
FROM (SELECT *, (micros - lag(micros) OVER (PARTITION BY login ORDER BY micros)) / 1e6 AS gap FROM dated_pushes)
GROUP BY login
