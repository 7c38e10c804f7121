-- What each address's latest good page says about its issue.
-- uses: page_tokens
WITH starts AS (
    SELECT url, max(place) AS block_start, arg_max(depth, place) AS block_depth
    FROM page_tokens WHERE tag = 'div' AND class LIKE '%discussion-event-status-closed%' GROUP BY url
), marked AS (
    SELECT *, tag = 'time' AND class = 'js-relative-date' AS is_time, tag = 'a' AND class = 'author' AS is_author,
        min(depth) FILTER (place >= block_start) OVER (PARTITION BY url ORDER BY place) = block_depth AS in_block
    FROM page_tokens LEFT JOIN starts USING (url)
), facts AS (
    SELECT url,
        first(instant ORDER BY place) FILTER (is_time) AS web_start_date,
        first(text ORDER BY place) FILTER (is_author) AS web_opened_author,
        first(instant ORDER BY place) FILTER (is_time AND in_block) AS closed_at,
        first(text ORDER BY place) FILTER (is_author AND in_block) AS closed_by,
        list(text ORDER BY place) FILTER (tag = 'span' AND class LIKE '%label%' AND text IS NOT NULL) AS labels
    FROM marked GROUP BY url
)
SELECT url, web_start_date, web_opened_author, labels,
    CASE WHEN closed_by IS NOT NULL THEN closed_at END AS web_closed_date,
    CASE WHEN closed_at IS NOT NULL THEN closed_by END AS web_closed_author
FROM facts
