-- uses: delay_features
WITH bins AS (
    SELECT unnest(range(1, 51))::INT AS bin_no, low - margin AS low, high - low + 2 * margin AS width
    FROM (
        SELECT min(arrival_delay_seconds) AS low, max(arrival_delay_seconds) AS high, if(low = high, 30, 0) AS margin
        FROM delay_features
    )
    WHERE high IS NOT NULL
)
SELECT bin_no, (low + (bin_no - 1) * width / 50) / 60 AS lower_minutes,
    (low + bin_no * width / 50) / 60 AS upper_minutes,
    count(arrival_delay_seconds) AS row_count
FROM bins
LEFT JOIN delay_features
    ON 50 * arrival_delay_seconds >= 50 * low + (bin_no - 1) * width
    AND 50 * arrival_delay_seconds < 50 * low + bin_no * width + (bin_no = 50)::INT
GROUP BY ALL
