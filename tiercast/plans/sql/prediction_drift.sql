SELECT batch_date, count(*) AS n, median(predicted_clv) AS median_predicted, avg(predicted_clv) AS mean_predicted,
       sum(predicted_clv) AS total_predicted, median_predicted / nullif(max(tier_cuts[1]), 0) AS median_ratio,
       list_sum(list(predicted_clv ORDER BY predicted_clv DESC)[:greatest(1, n // 10)]) / total_predicted
           AS top_decile_share,
       top_decile_share / nullif(max(train_top_decile_share), 0) AS concentration_ratio,
       [avg((tier_no = 1)::INT) / 0.5, avg((tier_no = 2)::INT) / 0.3,
        avg((tier_no = 3)::INT) / 0.15, avg((tier_no = 4)::INT) / 0.05] AS tier_mix_ratios
FROM scored_snapshots, live_bundle GROUP BY batch_date
