-- uses: touched_extensions
SELECT login, extension, count(*) AS n_files FROM touched_extensions GROUP BY login, extension
