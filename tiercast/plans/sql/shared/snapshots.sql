-- Each scoring snapshot once, with its numerics as a list in which non-finite values are null.
SELECT DISTINCT snapshot_id, customer_id, batch_date, extracted_at, loyalty_program_membership AS membership,
       [if(isfinite(x), x, NULL) FOR x IN [total_purchase_count, average_order_value, days_since_first_purchase,
                                           days_since_last_purchase, product_category_diversity]] AS numerics
FROM scoring_batches
