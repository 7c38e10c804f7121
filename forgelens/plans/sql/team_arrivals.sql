-- uses: repo_creation_dates, code_contributions
WITH created AS (
    SELECT repo, created_at AS repo_created_at, make_timestamp(epoch_us(created_at)) AS born
    FROM repo_creation_dates WHERE born >= TIMESTAMP '2011-02-12'
), arrivals AS (
    SELECT repo, login, min(created_at) AS first_at, min(utc) AS arrived
    FROM code_contributions WHERE month_idx >= 0 GROUP BY ALL
)
SELECT repo, login, first_at, repo_created_at,
    CAST(floor((epoch_us(arrived) - epoch_us(born)) / 86400e6) AS BIGINT) AS days,
    CASE
        WHEN days < 0 THEN NULL
        WHEN days <= 1 THEN 'dev_1_day'
        WHEN days <= 2 THEN 'dev_2_day'
        WHEN days <= 3 THEN 'dev_3_day'
        WHEN days <= 7 THEN 'dev_1_week'
        WHEN days <= 14 THEN 'dev_2_week'
        WHEN arrived <= born + INTERVAL 1 MONTH THEN 'dev_1_month'
        WHEN arrived <= born + INTERVAL 3 MONTH THEN 'dev_3_month'
        WHEN arrived <= born + INTERVAL 6 MONTH THEN 'dev_6_month'
        WHEN arrived <= born + INTERVAL 8 MONTH THEN 'dev_8_month'
        WHEN arrived <= born + INTERVAL 12 MONTH THEN 'dev_12_month'
    END AS bucket
FROM arrivals LEFT JOIN created USING (repo)
