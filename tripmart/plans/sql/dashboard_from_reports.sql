-- needs: rows_seen_by_one_load
SELECT 'headline_kpis' AS panel, * FROM {headline_kpis with raw_trips = rows_seen_by_one_load}
UNION ALL BY NAME
SELECT 'revenue_by_borough' AS panel, * FROM {revenue_by_borough with raw_trips = rows_seen_by_one_load}
UNION ALL BY NAME
SELECT 'revenue_profile' AS panel, * FROM {revenue_profile with raw_trips = rows_seen_by_one_load}
UNION ALL BY NAME
SELECT 'top_pickup_zones' AS panel, * FROM {top_pickup_zones with raw_trips = rows_seen_by_one_load}
UNION ALL BY NAME
SELECT 'discrepancy_breakdown' AS panel, * FROM {discrepancy_breakdown with raw_trips = rows_seen_by_one_load}
UNION ALL BY NAME
SELECT 'flag_rates_by_vendor' AS panel, * FROM {flag_rates_by_vendor with raw_trips = rows_seen_by_one_load}
