-- The default cleaning statistics of each numeric.
SELECT position, column_name,
       count(*) - count(value) AS missing,
       count(*) FILTER (value <= 0) AS non_positive,
       median(floored) AS fill, min(floored) AS raw_low, max(floored) AS raw_high,
       min(floored) / 1.5 AS low, max(floored) * 1.5 AS high
FROM (SELECT *, if(value < 0.001, 0.001, value) AS floored FROM customer_cells WHERE position <= 5 AND target > 0)
GROUP BY ALL
