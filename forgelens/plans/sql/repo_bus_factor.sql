-- uses: resolved_events
WITH people AS (
    SELECT repo, login, sum(payload.size) AS own,
        sum(own) OVER (PARTITION BY repo) AS total,
        sum(own) OVER (PARTITION BY repo ORDER BY own DESC, login) - own AS ahead
    FROM resolved_events
    WHERE type = 'PushEvent' AND login IS NOT NULL AND repo IS NOT NULL
    GROUP BY repo, login
    HAVING own > 0
), spreads AS (
    SELECT repo, sum(abs(a.own - b.own)) / 2 AS spread FROM people a JOIN people b USING (repo) GROUP BY repo
)
SELECT repo, count(*) AS n_developers, CAST(sum(own) AS BIGINT) AS commits, arg_min(login, ahead) AS top_login,
    max(own) / commits AS top_share, count(*) FILTER (2 * ahead <= total) AS bus_factor,
    any_value(spread) / n_developers / commits AS gini
FROM people JOIN spreads USING (repo)
GROUP BY repo
