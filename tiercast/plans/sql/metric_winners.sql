WITH scores AS (
    SELECT model, metric, score, if(metric IN ('decile_mape', 'mae_raw', 'rmse_log'), -score, score) AS merit
    FROM scorecards UNPIVOT (
        score FOR metric IN (spearman, norm_gini, top_decile_capture, decile_mape, mae_raw, r2_raw, r2_log, rmse_log)
    )
), winners AS (
    SELECT metric, min(model) FILTER (tied) AS winner, arg_min(score, model) FILTER (tied) AS best_score,
           count(*)::INT AS models_scored
    FROM (SELECT *, max(merit) OVER (PARTITION BY metric) AS best, best - merit <= 1e-9 * abs(best) AS tied FROM scores)
    GROUP BY metric
)
SELECT *, (count(*) OVER (PARTITION BY winner))::INT AS metrics_won, count(DISTINCT winner) OVER () = 1 AS metrics_agree
FROM winners
