-- uses: search_match_counts
WITH paused AS (
    SELECT *, requested_at - lag(requested_at) OVER searches >= INTERVAL 30 MINUTES AS starts
    FROM (SELECT DISTINCT * FROM search_requests WHERE visitor_id IS NOT NULL)
    JOIN search_match_counts USING (request_id)
    WINDOW searches AS (PARTITION BY visitor_id ORDER BY requested_at, request_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER searches AS session_no, row_number() OVER searches AS n,
           coalesce(max_deposit, 30000) AS deposit, coalesce(max_rent, 200) AS rent
    FROM paused
    WINDOW searches AS (PARTITION BY visitor_id ORDER BY requested_at, request_id)
)
SELECT arg_min(request_id, n) AS session_id, visitor_id, min(requested_at) AS started_at,
       max(requested_at) AS ended_at, count(*) AS request_count,
       count(*) FILTER (match_count = 0) AS empty_count,
       CASE WHEN empty_count = 0 THEN 'found' WHEN arg_max(match_count, n) = 0 THEN 'gave_up'
            ELSE 'recovered' END AS outcome,
       arg_max(deposit, n) > arg_min(deposit, n) OR arg_max(rent, n) > arg_min(rent, n)
           AS budget_raised
FROM numbered
GROUP BY visitor_id, session_no
