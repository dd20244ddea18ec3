-- uses: stop_hops
SELECT from_stop_id, to_stop_id, count(*) AS hop_count, avg(travel_seconds) AS avg_travel_seconds,
    median(travel_seconds) AS median_travel_seconds, max(travel_seconds) AS max_travel_seconds,
    avg(scheduled_seconds) AS avg_scheduled_seconds, sum(travel_seconds - scheduled_seconds)::BIGINT AS lost_seconds
FROM stop_hops
GROUP BY from_stop_id, to_stop_id
