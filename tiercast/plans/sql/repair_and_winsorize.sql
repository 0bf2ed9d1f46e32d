WITH repaired AS (
    SELECT customer_id, position, column_name, purchases, silence > tenure AS impossible,
           if(value IS NULL, NULL, greatest(if(position = 4 AND impossible, tenure, value), 0.001)) AS floored
    FROM customer_cells JOIN customers USING (customer_id) WHERE position <= 5
), cells AS (
    SELECT *, coalesce(floored, avg(floored) OVER (PARTITION BY position)) AS filled FROM repaired
), bounds AS (
    SELECT position, quantile_cont(filled, 0.001) / 1.5 AS low, quantile_cont(filled, 0.999) * 1.5 AS high
    FROM cells GROUP BY position
)
SELECT customer_id,
       max(least(greatest(filled, low), high)) FILTER (position = 1) AS total_purchase_count,
       max(least(greatest(filled, low), high)) FILTER (position = 2) AS average_order_value,
       max(least(greatest(filled, low), high)) FILTER (position = 3) AS days_since_first_purchase,
       max(least(greatest(filled, low), high)) FILTER (position = 4) AS days_since_last_purchase,
       max(least(greatest(filled, low), high)) FILTER (position = 5) AS product_category_diversity,
       bool_or(impossible) IS TRUE AS flag_invalid_recency,
       bool_or(purchases <> floor(purchases)) IS TRUE AS flag_fractional_count,
       bool_or(purchases < 1) IS TRUE AS flag_count_below_one,
       coalesce(list(column_name ORDER BY position) FILTER (filled NOT BETWEEN low AND high), []) AS outlier_columns
FROM cells JOIN bounds USING (position) GROUP BY customer_id
