-- uses: dated_pushes, latest_profiles
SELECT CAST(isodow(utc + to_hours(timezone)) AS INT) AS weekday, CAST(hour(utc + to_hours(timezone)) AS INT) AS local_hour,
    count(*) AS pushes, CAST(coalesce(sum(payload.size), 0) AS BIGINT) AS commits, count(DISTINCT login) AS developers
FROM dated_pushes JOIN latest_profiles ON user_name = login
WHERE timezone BETWEEN -12 AND 14
GROUP BY 1, 2
