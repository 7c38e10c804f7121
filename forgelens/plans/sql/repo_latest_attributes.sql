WITH latest AS (
    SELECT created_at AS seen_at, repository AS r
    FROM archive_events
    WHERE type IN ('PushEvent', 'GollumEvent') AND created_at IS NOT NULL AND repository.url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repository.url ORDER BY created_at DESC, event_id DESC) = 1
), timed AS (
    SELECT *, [TRY_CAST(regexp_replace(regexp_extract(text,
        '^(?:\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)|\d{4}/\d\d/\d\d \d\d:\d\d:\d\d [+-]\d{4})$'),
        ' ([+-])', '\1') AS TIMESTAMPTZ) FOR text IN [r.created_at, r.pushed_at]] AS times
    FROM latest
)
SELECT r.url AS repository_url, seen_at, r.id AS repository_id, r.owner, r.name, r.language, r.description, r.homepage,
    r.organization, r.master_branch, r.stargazers, r.watchers, r.forks, r.size, r.open_issues,
    r.fork, r.private, r.has_wiki, r.has_issues, r.has_downloads, times[1] AS repo_created_at, times[2] AS pushed_at
FROM timed
