WITH baskets AS (
    SELECT customer_id, order_id, min(booked_at) FILTER (amount > 0) AS ordered_at, sum(amount) AS value
    FROM order_lines WHERE booked_at < '2025-01-01' GROUP BY ALL HAVING ordered_at IS NOT NULL
)
SELECT customer_id, count(*) - 1 AS frequency, (DATE '2025-01-01' - min(ordered_at)::DATE)::INT AS age_days,
       (max(ordered_at)::DATE - min(ordered_at)::DATE)::INT AS recency_days,
       avg(value) FILTER (turn > 1) AS monetary_value
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id) AS turn FROM baskets)
GROUP BY customer_id
