SELECT column_name, missing, missing > 0 AS has_indicator, non_positive, fill, raw_low, raw_high, low, high,
       (SELECT count(*) FROM customers WHERE target > 0 AND silence > tenure) AS invalid_recency
FROM (
    SELECT * FROM learned_cleaning
    UNION ALL BY NAME
    SELECT 'loyalty' AS column_name, count(*) - count(loyalty) AS missing, if(avg(loyalty) > 0.5, 1, 0) AS fill
    FROM customers WHERE target > 0
)
