-- needs: judged_records
FROM judged_records QUALIFY max(meter_on::DATE) OVER () - meter_on::DATE <= 35
