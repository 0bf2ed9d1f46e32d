WITH nights AS (
    SELECT batch_date, date_trunc('week', batch_date)::DATE AS week_start,
           count(DISTINCT snapshot_id) FILTER (clipped) / count(DISTINCT snapshot_id) AS clipped_share
    FROM snapshot_cells GROUP BY ALL
), runs AS (
    -- An earlier night belongs to a run if every day since has been clipping too.
    SELECT batch_date, count(*) AS length
    FROM (
        SELECT night.batch_date FROM nights AS night JOIN nights AS earlier
        ON earlier.batch_date <= night.batch_date AND earlier.clipped_share > 0.01
        QUALIFY row_number() OVER (PARTITION BY night.batch_date ORDER BY earlier.batch_date DESC)
            = night.batch_date - earlier.batch_date + 1
    )
    GROUP BY batch_date
)
SELECT batch_date, clipped_share, coalesce(length, 0)::INT AS clipped_days, clipped_days >= 7 AS clip_trigger,
       calibration_alert IS TRUE AS calibration_trigger, ranking_alert IS TRUE AS ranking_trigger,
       clip_trigger OR calibration_trigger OR ranking_trigger AS retrain
FROM nights LEFT JOIN runs USING (batch_date) LEFT JOIN weekly_accuracy USING (week_start)
