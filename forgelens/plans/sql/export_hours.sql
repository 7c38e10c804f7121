-- uses: profile_working_hours, profile_commit_hours
SELECT 'working' AS source, * FROM profile_working_hours WHERE hour IS NOT NULL
UNION ALL
SELECT 'commit', * FROM profile_commit_hours WHERE hour IS NOT NULL
