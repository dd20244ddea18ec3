-- uses: schedule_match
SELECT current_status, row_number() OVER (ORDER BY count(*) DESC, current_status)::INT AS status_rank,
    count(*) AS row_count
FROM schedule_match
WHERE current_status IS NOT NULL
GROUP BY current_status
