-- uses: build_analytics
SELECT room_id, district, latitude, longitude, deposit, rent + maintenance_fee::DOUBLE AS rent_fee
FROM build_analytics
