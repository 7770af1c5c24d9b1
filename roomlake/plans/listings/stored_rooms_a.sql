SELECT DISTINCT ON (room_id) * FROM a_listings listing ORDER BY update_at DESC NULLS LAST, listing
