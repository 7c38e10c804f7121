-- uses: resolved_events, import_repository_list
WITH deleted AS (
    SELECT full_name FROM language_responses GROUP BY full_name HAVING arg_max(status, capture_id) = 404
), new_list AS (
    SELECT repository_url FROM import_repository_list
    WHERE NOT EXISTS (FROM deleted WHERE repository_url LIKE '%/%' AND full_name = regexp_extract(repository_url, '[^/]*/[^/]*$'))
), marked AS (
    SELECT type, month_idx, login, repository.url,
        EXISTS (FROM tracked_repos WHERE repository_url = repository.url) AS in_old,
        EXISTS (FROM new_list WHERE repository_url = repository.url) AS in_new
    FROM resolved_events
    WHERE type IN ('IssuesEvent', 'PushEvent', 'WatchEvent') AND month_idx >= 0
)
SELECT type, month_idx,
    count(*) FILTER (NOT in_old) AS n_added, count(*) FILTER (NOT in_new) AS n_removed, count(*) FILTER (in_new) AS n_events,
    count(DISTINCT url) FILTER (in_new) AS n_repos, count(DISTINCT login) FILTER (in_new) AS n_developers
FROM marked
WHERE in_old OR in_new
GROUP BY type, month_idx
