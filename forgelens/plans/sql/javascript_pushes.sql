-- Pushes to JavaScript repositories, with the commit at their head.
-- uses: resolved_events
SELECT *, repository.url AS repository_url, payload.head AS sha1
FROM resolved_events
WHERE type = 'PushEvent' AND repository.language = 'JavaScript'
