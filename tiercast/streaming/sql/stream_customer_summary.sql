SELECT customer_id, count(DISTINCT order_id) FILTER (amount > 0) AS order_count, sum(amount)::DOUBLE AS net_spend,
       net_spend / order_count AS average_order_value,
       (min(booked_at) FILTER (amount > 0))::DATE AS first_purchase,
       (max(booked_at) FILTER (amount > 0))::DATE AS last_purchase
FROM order_lines GROUP BY customer_id HAVING order_count > 0
