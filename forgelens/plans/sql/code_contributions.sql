-- Pushes and pull requests with login and repository, dated or not.
-- uses: resolved_events
SELECT * FROM resolved_events WHERE type IN ('PushEvent', 'PullRequestEvent') AND login IS NOT NULL AND repo IS NOT NULL
