-- Each snapshot with its value and tier under the live bundle, term by term.
WITH logs AS (
    SELECT snapshot_id,
           list(ln(least(greatest(if(value IS NULL, seen.median, greatest(value, 0.001)), seen.low), seen.high))
                ORDER BY position) AS logs
    FROM snapshot_cells GROUP BY ALL
), factors AS (
    SELECT snapshot_id, unnest(terms) AS term,
           logs || [CASE membership WHEN 'Enrolled' THEN 1 WHEN 'Not Enrolled' THEN 0 ELSE loyalty_fill END,
                    if(numerics[4] > numerics[3], 1, 0)] AS x
    FROM snapshots JOIN logs USING (snapshot_id), live_bundle
), sums AS (
    SELECT snapshot_id,
           sum(term.weight * (list_product([pow(x[i], term.powers[i]) FOR i IN range(1, 8)]) - term.mean) / term.spread
               ORDER BY term.powers) AS total
    FROM factors GROUP BY ALL
)
SELECT snapshots.*, bundle_id,
       smearing * exp(intercept + total) AS predicted_clv,
       CASE WHEN predicted_clv <= tier_cuts[1] THEN 1 WHEN predicted_clv <= tier_cuts[2] THEN 2
            WHEN predicted_clv <= tier_cuts[3] THEN 3 ELSE 4 END AS tier_no,
       tier_labels[tier_no] AS tier
FROM snapshots JOIN sums USING (snapshot_id), live_bundle
