-- The state of every issue after all its dated events.
WITH ends AS (
    SELECT payload_issue AS issue, count(*) AS n_events, min(created_at) AS first_at, max(created_at) AS last_at,
        first(payload.action ORDER BY created_at, event_id) AS first_action,
        last(payload.action ORDER BY created_at, event_id) AS status,
        first(url ORDER BY created_at, event_id) AS url
    FROM archive_events
    WHERE type = 'IssuesEvent' AND payload_issue IS NOT NULL AND created_at IS NOT NULL
    GROUP BY payload_issue
)
SELECT issue, n_events, status, url,
    CASE WHEN first_action = 'opened' THEN first_at END AS opened_at,
    CASE WHEN status = 'closed' THEN last_at END AS closed_at,
    coalesce(first_action IN ('opened', 'closed', 'reopened') AND (n_events = 1 OR status IN ('closed', 'reopened')), false)
        AS exportable
FROM ends
