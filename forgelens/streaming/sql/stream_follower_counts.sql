-- uses: follow_events
SELECT login,
    (SELECT count(DISTINCT target) FROM follow_events WHERE source = login) AS following,
    (SELECT count(DISTINCT source) FROM follow_events WHERE target = login) AS followers
FROM (SELECT source AS login FROM follow_events UNION SELECT target FROM follow_events)
