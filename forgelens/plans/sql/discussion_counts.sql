-- uses: resolved_events
SELECT login, repo,
    count(*) FILTER (type = 'CommitCommentEvent') AS commit_comments,
    count(*) FILTER (type = 'IssueCommentEvent') AS issue_comments,
    count(*) FILTER (type = 'PullRequestReviewCommentEvent') AS review_comments,
    commit_comments + issue_comments + review_comments AS discussions
FROM resolved_events
WHERE login IS NOT NULL AND repo IS NOT NULL
GROUP BY login, repo
HAVING discussions > 0
