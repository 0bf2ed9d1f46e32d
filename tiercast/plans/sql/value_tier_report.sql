SELECT model,
       CASE WHEN 100 * (rising - 1) <= 50 * (n - 1) THEN 'Standard (bottom 50%)'
            WHEN 100 * (rising - 1) <= 80 * (n - 1) THEN 'Growth (50-80%)'
            WHEN 100 * (rising - 1) <= 95 * (n - 1) THEN 'High value (80-95%)'
            ELSE 'VIP (top 5%)' END AS tier,
       count(*) AS customers, avg(actual) AS mean_actual, avg(predicted) AS mean_predicted, sum(actual) AS total_actual,
       sum(actual) / nullif(sum(sum(actual)) OVER (PARTITION BY model), 0) AS share_of_value
FROM ranked_predictions GROUP BY model, tier
