-- The tags and texts of each address's latest good page, with the text after each tag and the depth in divs.
WITH latest AS (
    SELECT url, html FROM issue_pages WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY capture_id DESC) = 1
), tokens AS (
    SELECT url, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (SELECT url, regexp_extract_all('<start>' || coalesce(html, ''), '<[^>]*>|[^<]+') AS parts FROM latest)
)
SELECT url, place, regexp_extract(token, '^<(/?\w+)', 1) AS tag, regexp_extract(token, '\sclass="([^"]*)"', 1) AS class,
    TRY_CAST(regexp_replace(regexp_extract(token,
        '\sdatetime="(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)|\d{4}/\d\d/\d\d \d\d:\d\d:\d\d [+-]\d{4})"', 1),
        ' ([+-])', '\1') AS TIMESTAMPTZ) AS instant,
    replace(replace(replace(replace(
        nullif(regexp_extract(lead(token) OVER in_page, '^[^<]*'), ''),
        '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS text,
    sum(CASE tag WHEN 'div' THEN 1 WHEN '/div' THEN -1 ELSE 0 END) OVER in_page AS depth
FROM tokens
WINDOW in_page AS (PARTITION BY url ORDER BY place)
