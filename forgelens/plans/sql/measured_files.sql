-- The files in the last successful run of the complexity tool on each commit.
SELECT repository_url, sha1, clone_dir, CAST(generate_subscripts(reports, 1) AS INT) AS file_no, unnest(reports) AS file
FROM (
    SELECT * FROM quality_reports WHERE reports IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repository_url, sha1 ORDER BY report_id DESC) = 1
)
