-- uses: recommendation_scores
SELECT district,
       (row_number() OVER (PARTITION BY district ORDER BY score DESC, room_id))::INT AS result_rank,
       room_id, score, monthly_cost, total_points
FROM recommendation_scores
JOIN (SELECT room_id, unnest([district, 'all']) AS district FROM served_rooms) USING (room_id)
WHERE district IS NOT NULL
QUALIFY result_rank <= 20
