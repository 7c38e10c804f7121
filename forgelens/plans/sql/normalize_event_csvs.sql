-- uses: event_csv_variants
SELECT record_id, kind, created_at,
    nullif(array_to_string(username, ''), '') AS username,
    nullif(array_to_string(repository, ''), '') AS repository,
    nullif(array_to_string(object, ''), '') AS object,
    nullif(array_to_string(target, ''), '') AS target,
    nullif(array_to_string(target_followers, ''), '') AS target_followers,
    nullif(array_to_string(target_repos, ''), '') AS target_repos
FROM event_csv_variants
