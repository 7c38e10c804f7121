-- uses: import_project_languages
WITH used AS (
    SELECT language, bytes, bytes / sum(bytes) OVER (PARTITION BY repo_id) AS share,
        row_number() OVER (PARTITION BY repo_id ORDER BY bytes DESC, language) AS place
    FROM (SELECT DISTINCT repo_id, language, bytes FROM import_project_languages WHERE bytes > 0)
)
SELECT language, count(*) AS n_projects, count(*) FILTER (place = 1) AS n_main, CAST(sum(bytes) AS BIGINT) AS total_bytes,
    avg(share) AS mean_share
FROM used
GROUP BY language
