SELECT column_name, nullif(corr(x, y), 'NaN') AS spearman_vs_value, nullif(corr(x, z), 'NaN') AS spearman_vs_loyalty,
       nullif(corr(ln(value), ln(target)), 'NaN') AS pearson_log_log,
       count(*) FILTER (loyalty = 1) AS enrolled, count(*) FILTER (loyalty = 0) AS not_enrolled,
       median(value) FILTER (loyalty = 1) AS median_enrolled, median(value) FILTER (loyalty = 0) AS median_not_enrolled
FROM (
    SELECT *, rank() OVER v + count(*) OVER v AS x, rank() OVER t + count(*) OVER t AS y,
           rank() OVER l + count(*) OVER l AS z
    FROM customer_cells SEMI JOIN complete_customers USING (customer_id)
    WINDOW v AS (PARTITION BY position ORDER BY value), t AS (PARTITION BY position ORDER BY target),
           l AS (PARTITION BY position ORDER BY loyalty)
)
GROUP BY column_name
