SELECT customer_id, order_count, first_order_value, last_order_value, past_year_spend, holdout_spend,
       holdout_spend > 0 AS purchased
FROM histories WHERE cutoff = '2024-01-01'
