SELECT payload_issue AS issue, arg_min(url, event_id) AS url, (row_number() OVER (ORDER BY payload_issue) - 1) // 10000 AS batch
FROM archive_events
WHERE type = 'IssuesEvent' AND payload_issue IS NOT NULL AND url IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM issue_labels l WHERE l.issue = payload_issue)
GROUP BY payload_issue
