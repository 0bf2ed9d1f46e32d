WITH coverage AS (
    SELECT model, count(*) AS logged, count(*) FILTER (isfinite(predicted) IS NOT TRUE) AS bad
    FROM (SELECT DISTINCT * FROM value_predictions) GROUP BY model
), board AS (
    SELECT model, kind, coalesce(logged, 0) AS logged_rows, coalesce(bad, 0) AS bad_predictions,
           (SELECT count(DISTINCT customer_id) FROM value_predictions) - coalesce(logged, 0) AS absent_customers,
           spearman
    FROM coverage FULL JOIN model_catalog USING (model) LEFT JOIN scorecards USING (model)
), marks AS (
    SELECT max(spearman) FILTER (model = 'fold_average') AS lowest, max(spearman) AS best,
           max(spearman) FILTER (kind = 'naive') AS bar
    FROM board
)
SELECT board.*, (spearman - lowest) / nullif(best - lowest, 0) AS lift, spearman > bar AS beats_naive,
       (logged_rows > 0 AND bad_predictions + absent_customers = 0 AND (kind = 'naive' OR beats_naive)) IS TRUE
           AS passed
FROM board, marks
