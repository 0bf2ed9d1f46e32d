-- One row per snapshot and numeric, beside what the live bundle saw in training.
SELECT *, coalesce(value IS NOT NULL AND greatest(value, 0.001) NOT BETWEEN seen.low AND seen.high, false) AS clipped
FROM (
    SELECT snapshot_id, batch_date, unnest([1, 2, 3, 4, 5]) AS position, unnest(numerics) AS value,
           unnest(inputs) AS seen
    FROM snapshots, live_bundle
)
