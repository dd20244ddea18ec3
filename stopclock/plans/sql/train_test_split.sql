-- uses: delay_features
SELECT id, line_no, trip_id, arrival_delay_minutes,
    CASE WHEN ('0x' || md5('42:' || id)[:8])::BIGINT / 4294967296 < 0.2 THEN 'test' ELSE 'train' END AS split,
    CASE WHEN ('0x' || md5('42:' || trip_id)[:8])::BIGINT / 4294967296 < 0.2 THEN 'test' ELSE 'train' END AS trip_split
FROM delay_features
WHERE arrival_delay_minutes IS NOT NULL
