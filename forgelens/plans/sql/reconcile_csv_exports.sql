-- uses: normalize_event_csvs, resolved_events
WITH kinds (type, kind) AS (
    VALUES ('TeamAddEvent', 'team-adds'), ('MemberEvent', 'member-adds'), ('CreateEvent', 'created'),
        ('PullRequestEvent', 'pulls'), ('FollowEvent', 'follows'), ('IssuesEvent', 'issues'), ('PushEvent', 'pushes')
), exported AS (
    SELECT kind, created_at, username, if(kind = 'follows', target, repository) FROM normalize_event_csvs
), in_store AS (
    SELECT kind, created_at, CASE kind WHEN 'created' THEN NULL WHEN 'member-adds' THEN member ELSE login END,
        if(kind = 'follows', target, repo)
    FROM resolved_events JOIN kinds USING (type)
), tallied AS (
    SELECT kind, created_at, 'csv' AS side FROM exported
    UNION ALL SELECT kind, created_at, 'store' FROM in_store
    UNION ALL SELECT kind, created_at, 'both' FROM (FROM exported INTERSECT ALL FROM in_store) WHERE created_at IS NOT NULL
)
SELECT kind, coalesce(strftime(make_timestamp(epoch_us(created_at)), '%Y-%m'), 'unknown') AS month,
    count(*) FILTER (side = 'both') AS n_matched,
    count(*) FILTER (side = 'csv') - n_matched AS n_csv_only,
    count(*) FILTER (side = 'store') - n_matched AS n_store_only
FROM tallied
GROUP BY 1, 2
