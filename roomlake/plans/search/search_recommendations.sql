-- uses: neighbourhood_rooms, recommendation_scores
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, room_id))::INT result_rank,
       room_id, score, deposit, rent, address
FROM neighbourhood_rooms JOIN recommendation_scores USING (room_id)
WHERE fits
QUALIFY result_rank <= 10
