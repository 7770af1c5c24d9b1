-- uses: facility_kinds
SELECT place_id, place_name, category, radius,
       radians(latitude) AS place_phi, radians(longitude) AS place_lam
FROM places JOIN facility_kinds USING (category_code)
WHERE latitude BETWEEN 33 AND 39 AND longitude BETWEEN 124 AND 132
