SELECT room_id, ds, cost / 240 AS monthly_cost, min(cost) OVER earlier / 240 AS previous_low
FROM (SELECT room_id, ds, min(deposit + 240 * rent::HUGEINT) AS cost FROM b_snapshots GROUP BY ALL)
WINDOW earlier AS (
    PARTITION BY room_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY cost < min(cost) OVER earlier
