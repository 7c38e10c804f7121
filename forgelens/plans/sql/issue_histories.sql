-- uses: resolved_events
SELECT issue, row_number() OVER history AS seq, event_id, type, created_at, payload.action, login, repo,
    (last_value(CASE WHEN type = 'IssuesEvent' THEN [payload.action] END IGNORE NULLS) OVER history)[1] AS status
FROM resolved_events
WHERE issue IS NOT NULL
WINDOW history AS (PARTITION BY issue ORDER BY created_at NULLS LAST, event_id)
