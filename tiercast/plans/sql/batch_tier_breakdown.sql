SELECT batch_date, number::INT AS tier_no, max(tier_labels[number]) AS tier,
       count(*) FILTER (scored.tier_no = number) AS customers,
       sum(if(scored.tier_no = number, predicted_clv, 0)) AS total_predicted,
       avg((scored.tier_no = number)::INT) AS customer_share, total_predicted / sum(predicted_clv) AS value_share
FROM scored_snapshots AS scored, live_bundle, range(1, 5) AS tiers(number)
GROUP BY batch_date, number
