WITH majorities AS (
    SELECT fold, max(members) / sum(members) AS majority_share
    FROM (
        SELECT fold, churned, count(*) AS members FROM customers JOIN customer_labels USING (customer_id)
        WHERE target > 0 AND churned IS NOT NULL GROUP BY ALL
    )
    GROUP BY fold
), folds AS (
    SELECT fold, count(*) AS val_rows, median(target) AS median_value,
           list_sum(list(target ORDER BY target DESC)[:greatest(1, count(*) // 10)]) / sum(target) AS top_decile_share
    FROM customers WHERE target > 0 GROUP BY fold
)
SELECT fold, (sum(val_rows) OVER () - val_rows)::BIGINT AS train_rows, val_rows, median_value, top_decile_share,
       majority_share, max(val_rows) OVER () - min(val_rows) OVER () <= 1 AS sizes_even,
       max(top_decile_share) OVER () - min(top_decile_share) OVER () < 0.15 AS tail_balanced
FROM folds LEFT JOIN majorities USING (fold)
