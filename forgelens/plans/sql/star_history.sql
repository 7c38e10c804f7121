SELECT repository.url AS repo_key, repository.owner AS repo_owner, repository.name AS repo_name,
    repository.stargazers AS stargazers_count, created_at AS entry_date
FROM archive_events
WHERE repo_key IS NOT NULL AND repo_owner IS NOT NULL AND repo_name IS NOT NULL
    AND stargazers_count IS NOT NULL AND entry_date IS NOT NULL
