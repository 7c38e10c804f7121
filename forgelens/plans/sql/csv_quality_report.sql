-- uses: event_csv_variants
SELECT r.kind, count(*) AS n_records, count(*) - count(v.record_id) AS n_malformed,
    count(*) FILTER (is_short) AS n_short,
    count(v.record_id) - count(created_at) AS n_bad_time,
    count(*) FILTER (len(username) = 0) AS n_no_username,
    count(*) FILTER (len(repository) = 0) AS n_no_repository,
    count(*) FILTER (len(object) = 0) AS n_no_object,
    count(*) FILTER (len(target) = 0) AS n_no_target,
    count(*) FILTER (
        greatest(len(username), len(repository), len(object), len(target), len(target_followers), len(target_repos)) > 1
    ) AS n_conflicts
FROM csv_records r LEFT JOIN event_csv_variants v ON v.record_id = r.record_id
WHERE record_no > 1 AND r.kind IN ('team-adds', 'member-adds', 'created', 'pulls', 'follows', 'issues', 'pushes')
GROUP BY r.kind
