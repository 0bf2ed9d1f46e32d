SELECT snapshot_id, customer_id, batch_date, predicted_clv, tier, bundle_id FROM scored_snapshots
