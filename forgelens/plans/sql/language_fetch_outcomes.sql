-- uses: language_answers
WITH asked AS (
    SELECT DISTINCT repo_id, id, nullif(regexp_extract(url, '[^/]*/[^/]*$'), '') AS full_name
    FROM project_sample LEFT JOIN projects ON id = repo_id WHERE repo_id IS NOT NULL
), attempts AS (
    SELECT full_name, count(*) AS attempts, arg_max(status, capture_id) AS last_status FROM language_responses GROUP BY ALL
)
SELECT repo_id, full_name,
    CASE
        WHEN id IS NULL THEN 'unknown'
        WHEN final_name <> full_name THEN 'redirected'
        WHEN final_name = full_name THEN 'fetched'
        WHEN last_status = 404 THEN 'deleted'
        ELSE 'failed'
    END AS outcome,
    coalesce(attempts, 0) AS n_attempts
FROM asked LEFT JOIN attempts USING (full_name) LEFT JOIN language_answers USING (full_name)
