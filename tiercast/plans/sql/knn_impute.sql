WITH cells AS (
    SELECT customer_id, position, column_name, if(value < 0.001, 0.001, value) AS value
    FROM customer_cells WHERE position <= 5
), gaps AS (
    SELECT * FROM cells WHERE value IS NULL
), distances AS (
    SELECT own.customer_id, other.customer_id AS donor,
           sqrt(5 / count(*) * sum((own.value - other.value) * (own.value - other.value) ORDER BY position)) AS distance
    FROM cells AS own JOIN cells AS other USING (position)
    WHERE own.value IS NOT NULL AND other.value IS NOT NULL AND own.customer_id IN (SELECT customer_id FROM gaps)
    GROUP BY ALL
), nearest AS (
    SELECT gaps.customer_id, gaps.position, gift.value AS given
    FROM gaps JOIN distances USING (customer_id)
    JOIN cells AS gift ON gift.customer_id = donor AND gift.position = gaps.position AND gift.value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gaps.customer_id, gaps.position ORDER BY distance, donor) <= 5
)
SELECT customer_id, column_name, coalesce(avg(given), max(overall)) AS imputed, count(given)::INT AS donors
FROM gaps LEFT JOIN nearest USING (customer_id, position)
JOIN (SELECT position, avg(value) AS overall FROM cells GROUP BY ALL) USING (position)
GROUP BY ALL
