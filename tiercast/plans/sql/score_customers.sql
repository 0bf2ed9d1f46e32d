SELECT snapshot_id, raw.customer_id, raw.batch_date, campaign, note, predicted_clv, tier
FROM scoring_batches AS raw JOIN scored_snapshots USING (snapshot_id)
