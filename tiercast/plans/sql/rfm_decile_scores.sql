SELECT customer_id, recency_days, order_count, spend,
       greatest(1, ceil(10 * (r - 1) / steps))::INT AS r_score,
       greatest(1, ceil(10 * (f - 1) / steps))::INT AS f_score,
       greatest(1, ceil(10 * (m - 1) / steps))::INT AS m_score,
       r_score + f_score + m_score AS rfm_score
FROM (
    SELECT *, (cutoff - last_purchase)::INT AS recency_days, greatest(1, count(*) OVER () - 1) AS steps,
           row_number() OVER (ORDER BY last_purchase, customer_id) AS r,
           row_number() OVER (ORDER BY order_count, customer_id) AS f,
           row_number() OVER (ORDER BY spend, customer_id) AS m
    FROM histories WHERE cutoff = '2024-01-01'
)
