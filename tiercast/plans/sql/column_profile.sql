SELECT column_name, count(*) - count(value) AS missing, count(DISTINCT value) AS distinct_values,
       min(value) AS minimum, median(value) AS median, max(value) AS maximum, avg(value) AS mean,
       stddev_samp(value) AS std, skewness(value) AS skew, kurtosis(value) AS kurtosis,
       max(value) / nullif(median(value), 0) AS max_over_median,
       if(count(DISTINCT value) <= 2, 'classification', 'regression') AS implied_task
FROM customer_cells GROUP BY column_name
UNION ALL BY NAME
SELECT 'loyalty_program_membership' AS column_name, count(*) - count(membership) AS missing,
       count(DISTINCT membership) AS distinct_values, 'classification' AS implied_task
FROM customers
