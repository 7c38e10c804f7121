SELECT min(event_id) AS event_id, type, created_at, count(*) AS n_copies, max(loaded_at) AS last_loaded_at
FROM archive_events
GROUP BY type, created_at, url, actor, actor_text, actor_attributes, repo, repository, target, head, payload_issue, payload
