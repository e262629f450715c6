FROM raw_trips UNION ALL BY NAME FROM inbox_trips
