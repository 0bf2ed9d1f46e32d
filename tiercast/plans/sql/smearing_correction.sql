WITH logged AS (
    SELECT DISTINCT model, customer_id, if(actual > 0, actual, NULL) AS outcome,
           ln(outcome) - predicted_log AS residual, if(actual > 0, exp(predicted_log), NULL) AS plain
    FROM value_predictions WHERE isfinite(actual) AND isfinite(predicted_log)
)
SELECT model, count(outcome) AS n, count(*) - count(outcome) AS rejected, stddev_pop(residual) AS residual_std,
       max(factor) AS smearing, avg(outcome) AS mean_actual, avg(plain) AS mean_plain,
       avg(factor * plain) AS mean_corrected, avg(abs(plain - outcome)) AS mae_plain,
       avg(abs(factor * plain - outcome)) AS mae_corrected
FROM (SELECT *, avg(exp(residual)) OVER (PARTITION BY model) AS factor FROM logged)
GROUP BY model
