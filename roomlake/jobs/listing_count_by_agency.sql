-- uses: build_analytics
SELECT agency_name, count(*)::INT AS property_count FROM build_analytics GROUP BY ALL
