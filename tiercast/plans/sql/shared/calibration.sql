SELECT model, greatest(1, ceil(10 * (rising - 1) / greatest(1, n - 1)))::INT AS decile, count(*) AS customers,
       avg(actual) AS mean_actual, avg(predicted) AS mean_predicted,
       abs(avg(predicted) - avg(actual)) / nullif(avg(actual), 0) AS error_share
FROM ranked_predictions GROUP BY ALL
