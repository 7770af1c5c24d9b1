-- uses: page_lists, page_entries
SELECT ds, crawl_id, stop_page::INT AS stop_page,
       CASE WHEN bool_or(page_no = stop_page AND entries IS NOT NULL) THEN 'complete'
            WHEN bool_or(page_no = stop_page) THEN 'failed'
            ELSE 'missing' END AS ending,
       coalesce(max(reached), 0) AS entries_read,
       coalesce(max(rejected), 0) AS entries_rejected,
       coalesce(sum(len(entries)) FILTER (page_no > stop_page), 0)::BIGINT AS entries_ignored
FROM page_lists
LEFT JOIN (
    SELECT ds, crawl_id, count(*) AS reached, count(*) FILTER (NOT usable) AS rejected
    FROM page_entries
    GROUP BY ALL
) USING (ds, crawl_id)
GROUP BY ds, crawl_id, stop_page
