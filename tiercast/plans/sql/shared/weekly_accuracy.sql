WITH outcomes AS (
    SELECT snapshot_id, last(actual_value ORDER BY observed_at, report_id) AS actual
    FROM realized_values WHERE isfinite(actual_value) GROUP BY ALL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY week_start) AS n,
           row_number() OVER (PARTITION BY week_start ORDER BY predicted_clv, snapshot_id) AS rising,
           row_number() OVER (PARTITION BY week_start ORDER BY predicted_clv DESC, snapshot_id) AS falling,
           row_number() OVER (PARTITION BY week_start ORDER BY actual DESC, snapshot_id) AS ideal,
           rank() OVER p + count(*) OVER p AS x, rank() OVER a + count(*) OVER a AS y
    FROM (
        SELECT *, date_trunc('week', batch_date)::DATE AS week_start
        FROM scored_snapshots JOIN outcomes USING (snapshot_id)
    )
    WINDOW p AS (PARTITION BY week_start ORDER BY predicted_clv), a AS (PARTITION BY week_start ORDER BY actual)
), deciles AS (
    SELECT week_start, abs(avg(predicted_clv) - avg(actual)) / nullif(avg(actual), 0) AS error_share
    FROM ranked GROUP BY week_start, greatest(1, ceil(10 * (rising - 1) / greatest(1, n - 1)))
), weeks AS (
    SELECT week_start, count(*) AS labelled, nullif(corr(x, y), 'NaN') AS spearman,
           sum(actual * (n + 1 - 2 * falling)) / nullif(sum(actual * (n + 1 - 2 * ideal)), 0) AS norm_gini,
           (SELECT avg(error_share) FROM deciles WHERE deciles.week_start = ranked.week_start) AS decile_mape
    FROM ranked GROUP BY week_start
)
SELECT weeks.*, spearman - test_spearman AS spearman_change,
       coalesce(spearman < heuristic_spearman, false) AS ranking_alert,
       coalesce(decile_mape >= 2 * test_decile_mape, false) AS calibration_alert
FROM weeks, live_bundle
