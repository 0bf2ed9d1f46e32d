WITH floored AS (
    SELECT customer_id, position, if(value < 0.001, 0.001, value) AS value FROM customer_cells
), filled AS (
    SELECT customer_id, list(coalesce(value, middle) ORDER BY position) AS x
    FROM floored JOIN (SELECT position, median(value) AS middle FROM floored GROUP BY ALL) USING (position)
    GROUP BY customer_id
)
SELECT customer_id,
       greatest(purchases * aov, 0.001) AS purchase_value,
       greatest(purchases / tenure, 0.001) AS purchase_rate,
       greatest(tenure / purchases, 0.001) AS inter_purchase_days,
       greatest(purchases * aov / tenure, 0.001) AS value_per_day,
       greatest(silence / tenure, 0.001) AS recency_ratio,
       greatest(silence * purchases / tenure, 0.001) AS dormancy,
       greatest(tenure - silence, 0.001) AS recency_span,
       if(silence > 2 * (tenure / purchases), 1, 0) AS is_lapsed
FROM (SELECT customer_id, x[1] AS purchases, x[2] AS aov, x[3] AS tenure, x[4] AS silence FROM filled)
