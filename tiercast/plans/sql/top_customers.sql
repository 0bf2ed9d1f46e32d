SELECT batch_date, (row_number() OVER (PARTITION BY batch_date ORDER BY predicted_clv DESC, snapshot_id))::INT AS place,
       snapshot_id, customer_id, predicted_clv, tier
FROM scored_snapshots QUALIFY place <= 10
