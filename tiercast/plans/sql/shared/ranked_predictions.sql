-- Each finite logged forecast once, with its ranks within its model.
SELECT *, count(*) OVER (PARTITION BY model) AS n,
       row_number() OVER (PARTITION BY model ORDER BY predicted, customer_id) AS rising,
       row_number() OVER (PARTITION BY model ORDER BY predicted DESC, customer_id) AS falling,
       row_number() OVER (PARTITION BY model ORDER BY actual DESC, customer_id) AS ideal,
       (rank() OVER by_predicted + count(*) OVER by_predicted) / 2 AS predicted_rank,
       (rank() OVER by_actual + count(*) OVER by_actual) / 2 AS actual_rank
FROM (SELECT DISTINCT * FROM value_predictions WHERE isfinite(actual) AND isfinite(predicted))
WINDOW by_predicted AS (PARTITION BY model ORDER BY predicted), by_actual AS (PARTITION BY model ORDER BY actual)
