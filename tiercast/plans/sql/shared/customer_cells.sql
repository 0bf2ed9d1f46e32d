-- One row per customer and number; positions 1 to 5 are the numerics, 6 is the target.
SELECT customer_id, target, loyalty,
       unnest([1, 2, 3, 4, 5, 6]) AS position,
       unnest(['total_purchase_count', 'average_order_value', 'days_since_first_purchase', 'days_since_last_purchase',
               'product_category_diversity', 'estimated_lifetime_value']) AS column_name,
       unnest([purchases, aov, tenure, silence, diversity, target]) AS value
FROM customers
