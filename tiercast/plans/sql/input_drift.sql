SELECT batch_date, seen.feature AS column_name, n, missing, clipped_share, middle AS median, skew,
       middle / nullif(seen.median, 0) - 1 AS median_shift,
       clipped_share > 0.01 AS clip_alert, (abs(median_shift) > 0.2) IS TRUE AS median_alert,
       (skew * seen.skew < 0) IS TRUE AS skew_alert, missing > 0 AND NOT seen.had_missing AS missing_alert
FROM (
    SELECT batch_date, seen, count(*) AS n, count(*) - count(value) AS missing, avg(clipped::INT) AS clipped_share,
           median(value) AS middle, if(min(value) < max(value), skewness(value), NULL) AS skew
    FROM snapshot_cells GROUP BY ALL
)
