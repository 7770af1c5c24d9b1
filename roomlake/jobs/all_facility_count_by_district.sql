-- uses: build_analytics
SELECT district, count(*)::INT AS property_count
FROM build_analytics
WHERE COLUMNS('_count$') > 0
GROUP BY ALL
