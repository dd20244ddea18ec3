-- uses: training_table_build
WITH labelled AS (
    SELECT f.* REPLACE (p.latitude AS latitude, p.longitude AS longitude, p.bearing AS bearing, p.speed AS speed)
    FROM feature_table_build f JOIN (SELECT DISTINCT * FROM positions_clean) p USING (id)
    WHERE arrival_delay_minutes IS NOT NULL
), audited AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (id, line_no))) FROM training_table_build)
    ON COLUMNS(*) INTO NAME column_name VALUE row_count
), filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM labelled) ON COLUMNS(*) INTO NAME column_name VALUE filled_count
), raw_cells AS (
    UNPIVOT (
        SELECT v.latitude, v.longitude, v.bearing, v.speed, v.current_stop_sequence
        FROM labelled JOIN (SELECT DISTINCT * FROM vehicle_positions) v USING (id)
    ) ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, row_count, row_count - filled_count AS missing_count,
    count(*) FILTER (regexp_full_match(cell, '(?i) *[+-]?nan *')) AS nan_count,
    count(*) FILTER (regexp_full_match(cell, '(?i) *[+-]?(inf|infinity) *')) AS infinite_count
FROM audited JOIN filled USING (column_name) LEFT JOIN raw_cells USING (column_name)
GROUP BY ALL
