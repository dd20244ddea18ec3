-- uses: positions_clean
SELECT DISTINCT *, date_diff('second', service_date::TIMESTAMP, datetime) AS observed_seconds
FROM (SELECT *, try_strptime(start_date, '%Y%m%d')::DATE AS service_date FROM positions_clean)
WHERE datetime IS NOT NULL AND regexp_full_match(start_date, '[0-9]{8}') AND year(service_date) BETWEEN 1970 AND 2037
