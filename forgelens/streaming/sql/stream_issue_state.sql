-- uses: issue_states
SELECT * EXCLUDE (url) FROM issue_states
