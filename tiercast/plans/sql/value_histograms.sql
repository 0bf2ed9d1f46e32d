WITH points AS (
    SELECT 'raw' AS axis, target AS value FROM customers WHERE target IS NOT NULL
    UNION ALL
    SELECT 'log', ln(target) FROM customers WHERE target > 0
), ranges AS (
    SELECT axis, min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
           max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM points GROUP BY axis
), counts AS (
    SELECT axis, least(60, 1 + floor(60 * (value - lo) / (hi - lo))) AS bin, count(*) AS inside
    FROM points JOIN ranges USING (axis) GROUP BY ALL
)
SELECT axis, bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 60 AS bin_low, lo + bin * (hi - lo) / 60 AS bin_high,
       coalesce(inside, 0) AS customers
FROM (SELECT *, unnest(range(1, 61)) AS bin FROM ranges) LEFT JOIN counts USING (axis, bin)
