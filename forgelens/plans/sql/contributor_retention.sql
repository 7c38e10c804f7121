-- uses: code_contributions
WITH activity AS (
    SELECT DISTINCT login, repo, month_idx, min(month_idx) OVER (PARTITION BY login, repo) AS cohort_idx
    FROM code_contributions WHERE month_idx >= 0
), cohorts AS (
    SELECT cohort_idx, count(*) AS cohort_size FROM activity WHERE month_idx = cohort_idx GROUP BY cohort_idx
)
SELECT cohort_idx, month_idx - cohort_idx AS months_later, cohort_size, count(*) AS active, count(*) / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_idx)
GROUP BY cohort_idx, month_idx, cohort_size
