-- Each user's latest successfully captured profile.
SELECT * FROM usage_profiles WHERE status = 200
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY capture_id DESC) = 1
