-- uses: response_verdicts
SELECT source, ds, request, count(*) AS attempts, max(fetched_at) AS last_tried_at,
       last(reason ORDER BY fetched_at, response_id) AS last_reason
FROM response_verdicts
GROUP BY source, ds, request
HAVING count(reason) = count(*)
