-- uses: resolved_events
SELECT login, repo, count(*) AS n_events, count(*) FILTER (payload.action = 'opened') AS n_opened,
    CAST(coalesce(sum(payload.pull_request.commits) FILTER (payload.action = 'opened'), 0) AS BIGINT) AS commits_proposed
FROM resolved_events
WHERE type = 'PullRequestEvent' AND login IS NOT NULL AND repo IS NOT NULL
GROUP BY login, repo
