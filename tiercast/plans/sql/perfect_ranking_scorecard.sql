SELECT 'perfect_ranking' AS model, count(*) AS n,
       if(min(target) < max(target), 1, NULL)::DOUBLE AS spearman, spearman AS norm_gini,
       list_sum(list(target ORDER BY target DESC)[:greatest(1, n // 10)]) / sum(target) AS top_decile_capture,
       top_decile_capture AS capture_ceiling, 0::DOUBLE AS decile_mape, 0::DOUBLE AS mae_raw,
       spearman AS r2_raw, spearman AS r2_log, 0::DOUBLE AS rmse_log
FROM customers WHERE target > 0 HAVING n > 0
