-- needs: load_zone_file
FROM load_zone_file QUALIFY count(*) OVER (PARTITION BY locationid) = 1
