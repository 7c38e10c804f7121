-- uses: javascript_pushes, measured_files
SELECT repository_url, sha1, file_no, repository.owner AS repository_owner, repository.name AS repository_name,
    replace(file.path, clone_dir || '/', '') AS path,
    file.aggregate.sloc, file.aggregate.cyclomatic, file.aggregate.cyclomatic_density,
    file.aggregate.halstead.difficulty AS halstead_difficulty, file.aggregate.halstead.volume AS halstead_volume,
    file.aggregate.halstead.effort AS halstead_effort, file.aggregate.halstead.bugs AS halstead_bugs,
    file.aggregate.halstead.time AS halstead_time, file.maintainability
FROM (SELECT * FROM javascript_pushes QUALIFY row_number() OVER (PARTITION BY repository_url, sha1 ORDER BY event_id) = 1)
JOIN measured_files USING (repository_url, sha1)
WHERE file IS NOT NULL
