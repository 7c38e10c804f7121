-- uses: resolved_events
WITH acts AS (
    SELECT *, type = 'FollowEvent' AS follows, if(follows, target, split_part(repo, '/', 1)) AS other
    FROM resolved_events
    WHERE type IN ('FollowEvent', 'PushEvent', 'IssuesEvent', 'PullRequestEvent', 'GollumEvent')
        AND month_idx >= 0 AND login IS NOT NULL AND other IS NOT NULL
), concerns AS (
    SELECT unnest(list_distinct([login, other])) AS person, * FROM acts
)
SELECT p.person AS login, p.month_idx,
    count(DISTINCT other) FILTER (follows AND c.login = p.person) AS following,
    count(DISTINCT c.login) FILTER (follows AND other = p.person) AS followers,
    count(DISTINCT (repo, c.login)) FILTER (NOT follows AND other = p.person) AS developers,
    count(DISTINCT repo) FILTER (NOT follows AND other <> p.person) AS foreign_contributions,
    count(*) FILTER (type = 'PushEvent' AND c.login = p.person) AS pushes,
    CAST(coalesce(sum(payload.size) FILTER (type = 'PushEvent' AND c.login = p.person), 0) AS BIGINT) AS commits
FROM (SELECT DISTINCT person, month_idx FROM concerns) p
JOIN concerns c ON c.person = p.person AND c.month_idx <= p.month_idx
GROUP BY p.person, p.month_idx
