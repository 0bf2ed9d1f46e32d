WITH ranked AS (
    SELECT target, row_number() OVER (ORDER BY target DESC) AS place, count(*) OVER () AS n,
           sum(target) OVER () AS total
    FROM customers WHERE target IS NOT NULL
)
SELECT share::INT AS top_percent, count(*) AS customers, sum(target) AS cumulative_value, min(target) AS lowest_value,
       sum(target) / nullif(max(total), 0) AS value_share
FROM ranked, range(1, 101) AS shares(share)
WHERE place <= greatest(1, share * n // 100)
GROUP BY share
