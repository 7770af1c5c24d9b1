-- uses: response_verdicts
SELECT source, response_id, ds, reason,
       bool_or(reason IS NULL) OVER (PARTITION BY source, ds, request) AS recovered
FROM response_verdicts
QUALIFY reason IS NOT NULL
