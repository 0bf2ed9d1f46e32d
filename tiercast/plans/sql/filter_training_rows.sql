SELECT *, count(*) OVER (PARTITION BY outcome) AS outcome_rows
FROM (
    SELECT customer_id,
           CASE WHEN customer_id > min(customer_id) OVER copies THEN 'duplicate'
                WHEN (silence <= tenure) IS NOT TRUE THEN 'invalid_recency'
                WHEN (target > 0) IS NOT TRUE THEN 'non_positive_target'
                ELSE 'kept' END AS outcome
    FROM customers
    WINDOW copies AS (PARTITION BY purchases, aov, tenure, silence, diversity, membership, target)
)
