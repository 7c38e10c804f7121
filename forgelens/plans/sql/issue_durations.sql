-- How long every issue whose opening was seen stayed open, censored at the end of 2013.
-- uses: issue_states
SELECT issue, closed_at IS NOT NULL AS closed,
    coalesce(epoch_us(closed_at), epoch_us(TIMESTAMP '2014-01-01')) - epoch_us(opened_at) AS duration_us
FROM issue_states
WHERE exportable AND duration_us >= 0
