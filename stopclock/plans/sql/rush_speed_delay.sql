-- uses: feature_table_build
SELECT coalesce(kind, 'all') AS day_type, coalesce(rush, 'all') AS day_period, coalesce(band, 'all') AS speed_category,
    count(*) AS observations, avg(arrival_delay_minutes) AS avg_delay_minutes,
    100 * avg(is_on_time::INT) AS on_time_percentage, 100 * avg(is_delayed::INT) AS delayed_percentage,
    100 * avg(is_early::INT) AS early_percentage
FROM (
    SELECT *, if(is_weekend, 'weekend', 'weekday') AS kind, speed_category AS band,
        if(is_morning_rush, 'morning_rush', if(is_evening_rush, 'evening_rush', 'off_peak')) AS rush
    FROM feature_table_build
    WHERE arrival_delay_minutes IS NOT NULL
)
GROUP BY CUBE (kind, rush, band)
HAVING count(*) > 0
