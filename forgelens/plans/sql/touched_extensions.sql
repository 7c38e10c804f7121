-- One row per push with a login and file with an extension that it touched.
-- uses: resolved_events
WITH touched AS (
    SELECT push_url AS url, regexp_extract(unnest(files).filename, '(?:^|/)\.*[^./][^/]*\.([^./]+)$', 1) AS extension
    FROM (
        SELECT * FROM push_files WHERE status = 200
        QUALIFY row_number() OVER (PARTITION BY push_url ORDER BY capture_id DESC) = 1
    )
)
SELECT event_id, login, repo, payload.size AS size, extension
FROM resolved_events JOIN touched USING (url)
WHERE type = 'PushEvent' AND login IS NOT NULL AND extension <> ''
