WITH pairs AS (
    SELECT stargazers_count AS y, unnest(['work_for_company', 'log_followers']) AS name,
        unnest([average_work_for_company, CASE WHEN average_followers > 0 THEN ln(average_followers) END]) AS x
    FROM projects JOIN project_sample USING (repository_url)
    WHERE stargazers_count > 0
)
SELECT predictor, count(x) AS n,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM (SELECT unnest(['work_for_company', 'log_followers']) AS predictor)
LEFT JOIN pairs ON name = predictor AND isfinite(x)
GROUP BY predictor
