SELECT event_id, repository.owner AS repository_owner, repository.url AS repository_url, repository.name AS repository_name,
    coalesce(actor_text, actor.login) AS push_author, created_at AS pushed_at, url AS push_url,
    payload.size AS commits_size, payload.head AS head_sha1
FROM archive_events
WHERE type = 'PushEvent' AND repository.url IN (SELECT t.repository_url FROM tracked_repos t)
