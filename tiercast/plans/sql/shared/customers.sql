-- The training table under short names, with every non-finite number as null.
SELECT customer_id,
       if(isfinite(total_purchase_count), total_purchase_count, NULL) AS purchases,
       if(isfinite(average_order_value), average_order_value, NULL) AS aov,
       if(isfinite(days_since_first_purchase), days_since_first_purchase, NULL) AS tenure,
       if(isfinite(days_since_last_purchase), days_since_last_purchase, NULL) AS silence,
       if(isfinite(product_category_diversity), product_category_diversity, NULL) AS diversity,
       loyalty_program_membership AS membership,
       CASE loyalty_program_membership WHEN 'Enrolled' THEN 1 WHEN 'Not Enrolled' THEN 0 END AS loyalty,
       if(isfinite(estimated_lifetime_value), estimated_lifetime_value, NULL) AS target,
       ((customer_id % 5 + 5) % 5)::INT AS fold
FROM customer_summary
