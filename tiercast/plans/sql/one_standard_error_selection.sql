WITH spread AS (
    SELECT model, count(*)::INT AS folds, avg(s) AS mean_score, min(s) AS min_score, max(s) AS max_score,
           coalesce(stddev_samp(s), 0) AS score_sd, score_sd / sqrt(folds) AS standard_error,
           coalesce(max(complexity), 7) AS complexity
    FROM (SELECT model, coalesce(score, 0) AS s FROM fold_scores) LEFT JOIN model_catalog USING (model)
    GROUP BY model
), judged AS (
    SELECT spread.*, spread.mean_score >= best.mean_score - best.standard_error AS within_one_se,
           best.mean_score - spread.mean_score AS traded_score
    FROM spread, (SELECT * FROM spread ORDER BY mean_score DESC, model LIMIT 1) AS best
)
SELECT * EXCLUDE (traded_score), row_number() OVER (ORDER BY within_one_se DESC, complexity, model) = 1 AS chosen,
       traded_score
FROM judged
