WITH cells AS (
    SELECT customer_id, fold, target, unnest(range(7)) AS axis,
           unnest([ln(purchases), ln(aov), ln(tenure), ln(silence), ln(diversity), loyalty,
                   (silence > tenure)::INT]) AS x
    FROM complete_customers
), scales AS (
    SELECT axis, avg(x) AS centre, if(min(x) < max(x), stddev_pop(x), 1) AS spread
    FROM cells WHERE fold > 0 GROUP BY axis
), points AS (
    SELECT customer_id, fold, target, list((x - centre) / spread ORDER BY axis) AS point
    FROM cells JOIN scales USING (axis) GROUP BY ALL
), nearest AS (
    SELECT own.customer_id, other.customer_id AS neighbour, other.target,
           list_distance(own.point, other.point) AS distance
    FROM points AS own, points AS other WHERE own.fold = 0 AND other.fold > 0
    QUALIFY row_number() OVER (PARTITION BY own.customer_id ORDER BY distance, neighbour) <= 10
)
SELECT customer_id, list(neighbour ORDER BY distance, neighbour) AS neighbour_ids, avg(target) AS predicted_uniform,
       coalesce(avg(target) FILTER (distance = 0), sum(target / distance) / sum(1 / distance)) AS predicted_weighted,
       max(distance) AS farthest_distance
FROM nearest GROUP BY customer_id
