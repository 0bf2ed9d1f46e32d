WITH learned AS (
    SELECT held_out AS fold, avg(target) AS by_mean, median(target) AS by_median,
           coalesce(avg(target) / nullif(avg(purchases * aov), 0), 1) AS scale
    FROM customers, range(5) AS folds(held_out) WHERE target > 0 AND customers.fold <> held_out GROUP BY held_out
)
SELECT customer_id, customers.fold, by_mean, by_median, coalesce(purchases * aov * scale, by_mean) AS by_heuristic
FROM customers LEFT JOIN learned USING (fold) WHERE target > 0
