-- uses: repo_creation_dates, code_contributions
WITH created AS (
    SELECT repo, created_at AS repo_created_at, make_timestamp(epoch_us(created_at)) AS born
    FROM repo_creation_dates WHERE born >= TIMESTAMP '2011-02-12'
), arrivals AS (
    SELECT repo, login, min(utc) AS arrived FROM code_contributions WHERE month_idx >= 0 GROUP BY ALL
), bucketed AS (
    SELECT repo, repo_created_at, list_position([
        arrived < born, arrived < born + INTERVAL 2 DAY, arrived < born + INTERVAL 3 DAY, arrived < born + INTERVAL 4 DAY,
        arrived < born + INTERVAL 8 DAY, arrived < born + INTERVAL 15 DAY, arrived <= born + INTERVAL 1 MONTH,
        arrived <= born + INTERVAL 3 MONTH, arrived <= born + INTERVAL 6 MONTH, arrived <= born + INTERVAL 8 MONTH,
        arrived <= born + INTERVAL 12 MONTH], true) - 1 AS bucket
    FROM created LEFT JOIN arrivals USING (repo)
)
SELECT repo, repo_created_at,
    count(*) FILTER (bucket = 1) AS dev_1_day, count(*) FILTER (bucket = 2) AS dev_2_day,
    count(*) FILTER (bucket = 3) AS dev_3_day, count(*) FILTER (bucket = 4) AS dev_1_week,
    count(*) FILTER (bucket = 5) AS dev_2_week, count(*) FILTER (bucket = 6) AS dev_1_month,
    count(*) FILTER (bucket = 7) AS dev_3_month, count(*) FILTER (bucket = 8) AS dev_6_month,
    count(*) FILTER (bucket = 9) AS dev_8_month, count(*) FILTER (bucket = 10) AS dev_12_month
FROM bucketed
GROUP BY repo, repo_created_at
