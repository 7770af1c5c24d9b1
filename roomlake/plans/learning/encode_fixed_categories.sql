-- uses: scoring_rows, district_names
SELECT room_id, area, deposit, rent, maintenance_fee, facility_count,
       (level = 0)::DOUBLE AS floor_level_0, (level = 1)::DOUBLE AS floor_level_1,
       (level = 2)::DOUBLE AS floor_level_2, (level = 3)::DOUBLE AS floor_level_3,
       (level = 4)::DOUBLE AS floor_level_4, (quarter = 0)::DOUBLE AS district_0,
       (quarter = 1)::DOUBLE AS district_1, (quarter = 2)::DOUBLE AS district_2,
       (quarter = 3)::DOUBLE AS district_3, (quarter = 4)::DOUBLE AS district_4,
       (quarter = 5)::DOUBLE AS district_5, (quarter = 6)::DOUBLE AS district_6,
       (quarter = 7)::DOUBLE AS district_7, (quarter = 8)::DOUBLE AS district_8,
       (quarter = 9)::DOUBLE AS district_9, (quarter = 10)::DOUBLE AS district_10,
       (quarter = 11)::DOUBLE AS district_11, (quarter = 12)::DOUBLE AS district_12,
       (quarter = 13)::DOUBLE AS district_13, (quarter = 14)::DOUBLE AS district_14,
       (quarter = 15)::DOUBLE AS district_15, (quarter = 16)::DOUBLE AS district_16,
       (quarter = 17)::DOUBLE AS district_17, (quarter = 18)::DOUBLE AS district_18,
       (quarter = 19)::DOUBLE AS district_19, (quarter = 20)::DOUBLE AS district_20,
       (quarter = 21)::DOUBLE AS district_21, (quarter = 22)::DOUBLE AS district_22,
       (quarter = 23)::DOUBLE AS district_23, (quarter = 24)::DOUBLE AS district_24,
       (facing = 0)::DOUBLE AS direction_0, (facing = 1)::DOUBLE AS direction_1,
       (facing = 2)::DOUBLE AS direction_2, (facing = 3)::DOUBLE AS direction_3,
       (facing = 4)::DOUBLE AS direction_4, (facing = 5)::DOUBLE AS direction_5,
       (facing = 6)::DOUBLE AS direction_6, (facing = 7)::DOUBLE AS direction_7
FROM (
    SELECT *, list_position(['저', '중', '고', '옥탑', '반지하'], floor_level) - 1 AS level,
           place - 1 AS quarter,
           coalesce(list_position(['동', '서', '남', '북', '동북', '동남', '서북', '서남'], direction), 0) - 1
               AS facing
    FROM scoring_rows JOIN district_names ON name = district
)
