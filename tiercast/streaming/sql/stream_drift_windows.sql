WITH signs AS (
    SELECT snapshot_id, bool_or(clipped) AS clipped, bool_or(value IS NULL AND NOT seen.had_missing) AS newly_missing
    FROM snapshot_cells GROUP BY snapshot_id
)
SELECT extracted_at::DATE AS window_date, hour(extracted_at)::INT AS window_hour, count(*) AS n,
       count(*) FILTER (clipped) AS clipped_rows, count(*) FILTER (newly_missing) AS newly_missing_rows,
       count(*) FILTER (membership NOT IN ('Enrolled', 'Not Enrolled')) AS unseen_rows,
       avg(predicted_clv) AS mean_predicted, count(*) FILTER (tier_no = 4) AS vip_rows,
       100 * clipped_rows > n OR newly_missing_rows > 0 OR unseen_rows > 0 AS alert
FROM scored_snapshots JOIN signs USING (snapshot_id) GROUP BY window_date, window_hour
