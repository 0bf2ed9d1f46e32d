SELECT customer_id, order_count::DOUBLE AS total_purchase_count, spend / order_count AS average_order_value,
       (cutoff - first_purchase)::DOUBLE AS days_since_first_purchase,
       (cutoff - last_purchase)::DOUBLE AS days_since_last_purchase,
       (
           SELECT count(DISTINCT category) FROM order_lines JOIN product_catalog USING (product_id)
           WHERE order_lines.customer_id = histories.customer_id AND amount > 0 AND booked_at < '2024-01-01'
       ) / (SELECT greatest(1, count(DISTINCT category)) FROM product_catalog) AS product_category_diversity,
       coalesce((
           SELECT last(membership ORDER BY changed_at, event_id) FROM loyalty_events AS changes
           WHERE changes.customer_id = histories.customer_id AND membership IS NOT NULL AND changed_at < '2024-01-01'
       ), 'Not Enrolled') AS loyalty_program_membership
FROM histories WHERE cutoff = '2024-01-01'
