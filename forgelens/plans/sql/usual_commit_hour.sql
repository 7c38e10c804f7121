-- uses: dated_pushes
SELECT login, CAST(hour(utc) AS INT) AS usual_hour, count(*) AS pushes_in_hour,
    CAST(sum(count(*)) OVER (PARTITION BY login) AS BIGINT) AS pushes
FROM dated_pushes
GROUP BY login, usual_hour
QUALIFY row_number() OVER (PARTITION BY login ORDER BY count(*) DESC, usual_hour) = 1
