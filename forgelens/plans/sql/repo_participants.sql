-- The distinct people who pushed, filed issues or pull requests, or edited the wiki of each repository.
-- uses: resolved_events
SELECT DISTINCT login, repo, split_part(repo, '/', 1) AS owner
FROM resolved_events
WHERE type IN ('PushEvent', 'IssuesEvent', 'PullRequestEvent', 'GollumEvent') AND login IS NOT NULL AND repo IS NOT NULL
