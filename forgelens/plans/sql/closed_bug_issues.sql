-- uses: issue_closers
SELECT user_name, count(*) AS closed_issues_count FROM issue_closers WHERE bug GROUP BY user_name
