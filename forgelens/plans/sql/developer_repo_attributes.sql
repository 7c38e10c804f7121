-- uses: commit_shares, time_spent_in_repo, discussion_counts, developer_code_quality
SELECT login, repo, coalesce(pushes, 0) AS pushes, coalesce(commits, 0) AS commits, commit_share, span_seconds, active_seconds,
    coalesce(discussions, 0) AS discussions, cyclomatic_density, maintainability
FROM commit_shares
FULL JOIN time_spent_in_repo USING (login, repo)
FULL JOIN discussion_counts USING (login, repo)
FULL JOIN (SELECT * FROM developer_code_quality WHERE repo <> '*') USING (login, repo)
