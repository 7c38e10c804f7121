-- uses: page_facts
WITH scraped AS (
    SELECT payload_issue AS issue, payload.number AS number, repository, labels
    FROM archive_events JOIN page_facts USING (url)
    WHERE type = 'IssuesEvent' AND payload_issue IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM issue_labels l WHERE l.issue = payload_issue)
    QUALIFY row_number() OVER (PARTITION BY payload_issue ORDER BY event_id) = 1
)
SELECT issue, CAST(unnest(coalesce(range(1, len(labels) + 1), [0])) AS INT) AS label_no, number,
    repository.owner AS repository_owner, repository.name AS repository_name, repository.url AS repository_url,
    unnest(labels) AS label
FROM scraped
