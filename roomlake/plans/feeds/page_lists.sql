-- The last good list of each page, and the page at which its crawl stops.
WITH lists AS (
    SELECT DISTINCT ON (ds, crawl_id, page_no)
           ds, crawl_id, page_no, json_extract(answer, '$.result.roomList[*]') AS entries
    FROM (SELECT *, try_cast(body AS JSON) AS answer FROM b_page_responses)
    WHERE http_status = 200 AND json_type(answer, '$.result.roomList') = 'ARRAY'
    ORDER BY fetched_at DESC, response_id DESC
), pages AS (
    SELECT *, list(if(len(entries) > 0, page_no, 0)) OVER (PARTITION BY ds, crawl_id) AS filled
    FROM (SELECT DISTINCT ds, crawl_id, page_no FROM b_page_responses)
    LEFT JOIN lists USING (ds, crawl_id, page_no)
)
SELECT * EXCLUDE (filled),
       list_min([n FOR n IN range(1, len(filled) + 2) IF NOT list_contains(filled, n)]) AS stop_page
FROM pages
