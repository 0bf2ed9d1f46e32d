SELECT CASE WHEN 100 * (rising - 1) <= 50 * (n - 1) THEN 'Standard (bottom 50%)'
            WHEN 100 * (rising - 1) <= 80 * (n - 1) THEN 'Growth (50-80%)'
            WHEN 100 * (rising - 1) <= 95 * (n - 1) THEN 'High value (80-95%)'
            ELSE 'VIP (top 5%)' END AS tier,
       count(*) AS customers, avg(spend) AS mean_past, avg(holdout_spend) AS mean_future,
       sum(holdout_spend) AS total_future,
       sum(holdout_spend) / nullif(sum(sum(holdout_spend)) OVER (), 0) AS share_of_future
FROM (
    SELECT *, row_number() OVER (ORDER BY spend, customer_id) AS rising, count(*) OVER () AS n
    FROM histories WHERE cutoff = '2024-01-01'
)
GROUP BY tier
