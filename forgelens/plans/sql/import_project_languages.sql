-- uses: language_answers
WITH entries AS (
    SELECT full_name AS asked, final_name, api_url, unnest(json_keys(body)) AS language,
        CAST(unnest(json_extract(body, '$.*')) AS BIGINT) AS bytes, generate_subscripts(json_keys(body), 1) AS place
    FROM language_answers
)
SELECT repo_id, language, bytes, final_name <> asked AS is_redirected, api_url AS url, final_name AS full_name
FROM project_sample JOIN projects p ON id = repo_id
JOIN (SELECT * FROM entries QUALIFY place = max(place) OVER (PARTITION BY asked, language))
    ON asked = nullif(regexp_extract(p.url, '[^/]*/[^/]*$'), '')
