-- uses: resolved_events
WITH added AS (
    SELECT DISTINCT repo, member, split_part(repo, '/', 1) AS owner
    FROM resolved_events WHERE type = 'MemberEvent' AND member IS NOT NULL AND repo IS NOT NULL
)
SELECT login,
    (SELECT count(*) FROM added WHERE owner = login) AS collaborators,
    (SELECT count(*) FROM added WHERE member = login AND owner <> login) AS foreign_collaborations
FROM (SELECT owner AS login FROM added UNION SELECT member FROM added)
