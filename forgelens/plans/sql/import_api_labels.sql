WITH inserted AS (
    SELECT * FROM issue_labels a
    WHERE url IS NOT NULL AND len(labels) > 0
        AND issue IN (SELECT payload_issue FROM archive_events WHERE type = 'IssuesEvent')
        AND NOT EXISTS (SELECT 1 FROM issue_labels s WHERE s.url IS NULL AND s.issue = a.issue)
    QUALIFY row_number() OVER (PARTITION BY issue ORDER BY label_doc_id) = 1
)
SELECT issue, CAST(generate_subscripts(labels, 1) AS INT) AS label_no, number, owner, name, url, unnest(labels) AS label
FROM inserted
