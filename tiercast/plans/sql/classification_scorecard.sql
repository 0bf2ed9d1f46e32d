WITH logged AS (
    SELECT DISTINCT * FROM class_predictions WHERE actual IS NOT NULL AND predicted IS NOT NULL
), classes AS (
    SELECT model, label, count(*) FILTER (actual = label) AS members, count(*) FILTER (predicted = label) AS calls,
           count(*) FILTER (actual = label AND predicted = label) AS matches
    FROM logged JOIN (SELECT DISTINCT model, unnest([actual, predicted]) AS label FROM logged) USING (model)
    GROUP BY ALL
), by_label AS (
    SELECT model, sum(members)::BIGINT AS n, sum(matches) / sum(members) AS accuracy,
           avg(matches / nullif(members, 0)) AS balanced_accuracy, avg(2 * matches / (members + calls)) AS f1_macro
    FROM classes GROUP BY model
), chances AS (
    SELECT model, probability, least(greatest(probability, 1e-9), 1 - 1e-9) AS clipped,
           (actual = max(actual) OVER (PARTITION BY model))::INT AS positive
    FROM logged WHERE isfinite(probability) QUALIFY count(DISTINCT actual) OVER (PARTITION BY model) = 2
), by_chance AS (
    SELECT model, (avg(mid_rank) FILTER (positive = 1) - (sum(positive) + 1) / 2) / sum(1 - positive) AS roc_auc,
           avg(hit_rate) FILTER (positive = 1) AS average_precision,
           -avg(ln(if(positive = 1, clipped, 1 - clipped))) AS log_loss
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
               avg(positive) OVER (PARTITION BY model ORDER BY probability DESC) AS hit_rate
        FROM chances WINDOW rising AS (PARTITION BY model ORDER BY probability)
    )
    GROUP BY model
)
SELECT * FROM by_label LEFT JOIN by_chance USING (model)
