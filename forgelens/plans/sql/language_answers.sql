-- The latest successful answer for each name, where it is usable.
SELECT full_name, regexp_extract(final_url, '[^/]*/[^/]*$') AS final_name, api_url, body
FROM language_responses
WHERE status = 200
QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY capture_id DESC) = 1
    AND final_url LIKE '%/%'
    AND CASE WHEN json_valid(body) THEN
        json_type(body) = 'OBJECT' AND len([kind FOR kind IN json_type(body, '$.*') IF kind NOT LIKE '%BIGINT']) = 0
    END
