-- uses: feature_table_build
SELECT hour, count(*) AS observations, count(arrival_delay_minutes) AS known_delays,
    avg(arrival_delay_minutes) AS avg_delay_minutes
FROM feature_table_build
WHERE hour IS NOT NULL
GROUP BY hour
