-- uses: numeric_feature_values
SELECT feature, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std_sample,
    stddev_pop(value) AS std_population, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM numeric_feature_values
GROUP BY feature
