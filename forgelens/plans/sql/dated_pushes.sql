-- Pushes with time and login.
-- uses: resolved_events
SELECT *, epoch_us(created_at) AS micros FROM resolved_events
WHERE type = 'PushEvent' AND login IS NOT NULL AND created_at IS NOT NULL
