-- uses: positions_clean
SELECT id, datetime, hour(datetime)::INT AS hour, (isodow(datetime) - 1)::INT AS day_of_week,
    day(datetime)::INT AS day_of_month, month(datetime)::INT AS month,
    coalesce(isodow(datetime) > 5, false) AS is_weekend,
    coalesce(hour(datetime) IN (7, 8, 9, 17, 18, 19), false) AS is_rush_hour,
    coalesce(hour(datetime) IN (7, 8, 9), false) AS is_morning_rush,
    coalesce(hour(datetime) IN (17, 18, 19), false) AS is_evening_rush,
    hour(datetime) + minute(datetime) / 60 AS time_of_day
FROM positions_clean
