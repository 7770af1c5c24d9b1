-- Each kind of facility with its map category code and its radius in metres.
FROM (VALUES ('market', 'MT1', 1712), ('store', 'CS2', 629), ('subway', 'SW8', 1058),
             ('restaurant', 'FD6', 500), ('cafe', 'CE7', 987), ('hospital', 'HP8', 946)
) AS kinds (category, category_code, radius)
