-- uses: code_contributions
SELECT repo, login, created_at AS first_at, type AS first_type
FROM code_contributions
WHERE created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repo, login ORDER BY created_at, event_id) = 1
