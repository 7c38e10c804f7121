-- uses: resolved_events
WITH steps AS (
    SELECT issue, month_idx, payload.action AS action, first(repo) OVER history AS repo,
        lead(month_idx) OVER history AS next_idx
    FROM resolved_events
    WHERE type = 'IssuesEvent' AND issue IS NOT NULL AND repo IS NOT NULL AND created_at IS NOT NULL
        AND payload.action IN ('opened', 'closed', 'reopened')
    WINDOW history AS (PARTITION BY issue ORDER BY created_at, event_id)
)
SELECT repo, month_idx,
    count(*) FILTER (action = 'opened') AS n_opened,
    count(*) FILTER (action = 'closed') AS n_closed,
    count(*) FILTER (action = 'reopened') AS n_reopened,
    (SELECT count(*) FROM steps s
     WHERE s.repo = p.repo AND s.action <> 'closed' AND s.month_idx <= p.month_idx
        AND (s.next_idx IS NULL OR s.next_idx > p.month_idx)) AS open_at_end
FROM steps p
WHERE month_idx >= 0
GROUP BY repo, month_idx
