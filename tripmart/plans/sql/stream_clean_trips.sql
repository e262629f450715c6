-- needs: clean_trips
FROM clean_trips
