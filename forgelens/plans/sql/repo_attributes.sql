-- uses: resolved_events, repo_creation_dates
WITH totals AS (
    SELECT repo, split_part(repo, '/', 1) AS owner, min(created_at) AS first_event_at, max(created_at) AS last_event_at,
        count(DISTINCT login) FILTER (type IN ('PushEvent', 'IssuesEvent', 'PullRequestEvent', 'GollumEvent')) AS contributors,
        count(DISTINCT member) FILTER (type = 'MemberEvent') AS collaborators,
        CAST(coalesce(sum(payload.size) FILTER (type = 'PushEvent'), 0) AS BIGINT) AS commits,
        count(*) FILTER (type = 'PushEvent') AS pushes,
        count(*) FILTER (type = 'IssuesEvent' AND payload.action = 'opened') AS issues_opened,
        count(*) FILTER (type = 'PullRequestEvent' AND payload.action = 'opened') AS pull_requests_opened,
        count(*) FILTER (type = 'GollumEvent') AS wiki_edits,
        count(*) FILTER (type = 'CreateEvent' AND coalesce(payload.object, payload.ref_type) = 'branch') AS branches_created,
        count(*) FILTER (type = 'CreateEvent' AND coalesce(payload.object, payload.ref_type) = 'tag') AS tags_created,
        count(*) FILTER (type = 'TeamAddEvent') AS team_adds
    FROM resolved_events WHERE repo IS NOT NULL GROUP BY repo
), standing AS (
    SELECT repo, repository.language, repository.stargazers, repository.forks
    FROM resolved_events WHERE created_at IS NOT NULL AND repository.stargazers IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo ORDER BY created_at DESC, event_id DESC) = 1
)
SELECT * FROM totals LEFT JOIN standing USING (repo) LEFT JOIN (SELECT repo, created_at FROM repo_creation_dates) USING (repo)
