-- uses: event_repo_identities
SELECT identity, coalesce(last(name ORDER BY created_at, event_id) FILTER (id IS NOT NULL), identity) AS repo,
    count(*) AS n_events, count(DISTINCT name) AS n_names,
    CAST(coalesce(sum(size) FILTER (type = 'PushEvent'), 0) AS BIGINT) AS commits,
    count(DISTINCT login) FILTER (type IN ('PushEvent', 'PullRequestEvent')) AS contributors
FROM event_repo_identities
GROUP BY identity
