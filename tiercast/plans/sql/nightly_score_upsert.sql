SELECT customer_id, snapshot_id, batch_date, predicted_clv, tier, bundle_id
FROM scored_snapshots WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC, snapshot_id DESC) = 1
