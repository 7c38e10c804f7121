-- Who closed each labelled issue.
-- uses: page_facts, issue_label_groups
SELECT issue, bug, feature, web_closed_author AS user_name
FROM archive_events JOIN page_facts USING (url) JOIN issue_label_groups ON issue = payload_issue
WHERE type = 'IssuesEvent' AND web_closed_author IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY issue ORDER BY created_at NULLS LAST, event_id) = 1
