-- uses: follow_stats, developers_in_own_repos, collaborator_counts, foreign_repo_contributions, developer_code_quality,
-- uses: time_spent_in_repo, commit_shares, discussion_counts, closed_feature_issues, closed_bug_issues,
-- uses: commit_timing, usual_commit_hour
SELECT login, coalesce(following, 0) AS following, coalesce(followers, 0) AS followers, coalesce(developers, 0) AS developers,
    coalesce(collaborators, 0) AS collaborators, coalesce(foreign_collaborations, 0) AS foreign_collaborations,
    coalesce(foreign_contributions, 0) AS foreign_contributions, cyclomatic_density, maintainability,
    coalesce(active_seconds, 0) AS active_seconds, CAST(coalesce(commits, 0) AS BIGINT) AS commits,
    CAST(coalesce(discussions, 0) AS BIGINT) AS discussions,
    coalesce(closed_features, 0) AS closed_features, coalesce(closed_bugs, 0) AS closed_bugs,
    days_since_first, days_since_last, mean_gap_seconds, usual_hour
FROM follow_stats
FULL JOIN (SELECT owner AS login, developers FROM developers_in_own_repos) USING (login)
FULL JOIN collaborator_counts USING (login)
FULL JOIN foreign_repo_contributions USING (login)
FULL JOIN (SELECT * FROM developer_code_quality WHERE repo = '*') USING (login)
FULL JOIN (SELECT login, sum(active_seconds) AS active_seconds FROM time_spent_in_repo GROUP BY login) USING (login)
FULL JOIN (SELECT login, sum(commits) AS commits FROM commit_shares GROUP BY login) USING (login)
FULL JOIN (SELECT login, sum(discussions) AS discussions FROM discussion_counts GROUP BY login) USING (login)
FULL JOIN (SELECT user_name AS login, closed_issues_count AS closed_features FROM closed_feature_issues) USING (login)
FULL JOIN (SELECT user_name AS login, closed_issues_count AS closed_bugs FROM closed_bug_issues) USING (login)
FULL JOIN commit_timing USING (login)
FULL JOIN usual_commit_hour USING (login)
