-- Every stored event with its login, repository, follow target, member and monthly period.
SELECT
    event_id, type, created_at, url, repository, payload, payload_issue AS issue,
    coalesce(
        nullif(actor.login, ''), nullif(payload.actor, ''), nullif(actor_attributes.login, ''), nullif(actor_text, '')
    ) AS login,
    nullif(regexp_extract(
        coalesce(nullif(e.repo.url, ''), nullif(repository.url, ''), nullif(head.repo.url, ''), nullif(payload.repo, '')),
        '[^/]+/[^/]+$'), '') AS repo,
    nullif(regexp_extract(
        coalesce(nullif(repository.url, ''), nullif(e.repo.url, ''), nullif(head.repo.url, ''), nullif(payload.repo, '')),
        '[^/]+/[^/]+$'), '') AS created_repo,
    coalesce(nullif(payload.target.login, ''), nullif(e.target.login, '')) AS target,
    CASE WHEN payload.target.login <> '' THEN payload.target ELSE e.target END AS followed,
    nullif(CASE
        WHEN payload.member NOT LIKE '%,%' THEN payload.member
        WHEN json_valid(payload.member) THEN json_extract_string(payload.member, '$.login')
    END, '') AS member,
    make_timestamp(epoch_us(created_at)) AS utc,
    CAST((year(utc) - 2011) * 12 + month(utc) - 2 - CAST(day(utc) < 12 AS INT) AS INT) AS month_idx
FROM archive_events e
