-- uses: training_rows
WITH found AS (
    SELECT *, list_sort(list(DISTINCT floor_level) OVER ()) AS all_levels,
           list_sort(list(DISTINCT district) OVER ()) AS all_districts
    FROM training_rows
), kept AS (
    SELECT *, if(len(all_levels) = 2, all_levels[2:], all_levels) AS levels,
           if(len(all_districts) = 2, all_districts[2:], all_districts) AS districts
    FROM found
)
SELECT room_id, status, list_position(levels, floor_level) - 1 AS floor_level_slot,
       (len(levels) + list_position(districts, district) - 1)::INT AS district_slot,
       (len(levels) + len(districts))::INT AS slot_count
FROM kept
