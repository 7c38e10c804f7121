-- Follow events that name both people, dated or not.
-- uses: resolved_events
SELECT login AS source, target, followed, created_at, event_id, month_idx
FROM resolved_events
WHERE type = 'FollowEvent' AND login IS NOT NULL AND target IS NOT NULL
