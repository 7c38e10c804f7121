WITH named AS (
    SELECT string_split(path, '/')[-1] AS file_name, try_strptime(file_name, '%Y-%m-%d-%-H.json.gz') AS hour_start
    FROM archive_files
    WHERE strftime(hour_start, '%Y-%m-%d-%-H.json.gz') = file_name
), months AS (
    SELECT DISTINCT CAST(date_trunc('month', hour_start) AS TIMESTAMP) AS first_hour FROM named
), hours AS (
    SELECT unnest(range(first_hour, first_hour + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS utc FROM months
)
SELECT timezone('UTC', utc) AS hour_start, strftime(utc, '%Y-%m-%d-%-H.json.gz') AS file_name
FROM hours
WHERE utc NOT IN (SELECT hour_start FROM named)
