SELECT membership AS unseen_level, count(*) AS snapshots, count(DISTINCT customer_id) AS customers,
       count(DISTINCT batch_date) AS batches, min(batch_date) AS first_seen, max(batch_date) AS last_seen
FROM snapshots WHERE membership NOT IN ('Enrolled', 'Not Enrolled') GROUP BY membership
