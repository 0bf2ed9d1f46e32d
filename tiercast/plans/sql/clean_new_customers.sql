WITH memberships AS (
    SELECT if(avg(loyalty) > 0.5, 1, 0) AS commoner, count(loyalty) < count(*) AS had_unknown
    FROM customers WHERE target > 0
), cells AS (
    SELECT *, if(numerics[position] IS NULL, fill, greatest(numerics[position], 0.001)) AS filled,
           least(greatest(filled, low), high) AS cleaned,
           CASE membership WHEN 'Enrolled' THEN 1 WHEN 'Not Enrolled' THEN 0 END AS known
    FROM snapshots, learned_cleaning, memberships
)
SELECT snapshot_id,
       max(cleaned) FILTER (position = 1) AS total_purchase_count,
       max(cleaned) FILTER (position = 2) AS average_order_value,
       max(cleaned) FILTER (position = 3) AS days_since_first_purchase,
       max(cleaned) FILTER (position = 4) AS days_since_last_purchase,
       max(cleaned) FILTER (position = 5) AS product_category_diversity,
       max(coalesce(known, commoner)) AS loyalty,
       max(if(numerics[4] > numerics[3], 1, 0)) AS flag_invalid_recency,
       (count(*) FILTER (cleaned <> filled))::INT AS clipped_values,
       list_concat(
           coalesce(list(column_name ORDER BY position) FILTER (numerics[position] IS NULL AND missing > 0), []),
           if(bool_or(known IS NULL AND had_unknown), ['loyalty'], [])
       ) AS missing_indicators
FROM cells GROUP BY snapshot_id
