-- uses: javascript_pushes, measured_files
SELECT login, coalesce(repo, '*') AS repo, count(*) AS n_files, CAST(sum(file.aggregate.sloc) AS BIGINT) AS sloc,
    sum(file.aggregate.sloc * file.aggregate.cyclomatic_density) / sum(file.aggregate.sloc) AS cyclomatic_density,
    sum(file.aggregate.sloc * file.maintainability) / sum(file.aggregate.sloc) AS maintainability
FROM (SELECT DISTINCT login, repo, repository_url, sha1 FROM javascript_pushes WHERE login IS NOT NULL AND repo IS NOT NULL) p
JOIN measured_files USING (repository_url, sha1)
WHERE file.aggregate.sloc > 0 AND isfinite(file.aggregate.cyclomatic_density) AND isfinite(file.maintainability)
GROUP BY GROUPING SETS ((login, p.repo), (login))
