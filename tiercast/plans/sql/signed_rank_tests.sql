WITH differences AS (
    SELECT a.model AS model_a, b.model AS model_b, round(a.score - b.score, 9) AS d
    FROM fold_scores AS a JOIN fold_scores AS b USING (fold)
    WHERE a.model < b.model AND d IS NOT NULL QUALIFY count(*) OVER (PARTITION BY a.model, b.model) >= 2
), ranked AS (
    SELECT model_a, model_b, list(size_rank) AS ranks, sum(if(d > 0, size_rank, 0)) AS observed
    FROM (
        SELECT *, (rank() OVER sizes + count(*) OVER sizes) / 2 AS size_rank FROM differences WHERE d <> 0
        WINDOW sizes AS (PARTITION BY model_a, model_b ORDER BY abs(d))
    )
    GROUP BY ALL
), signs AS (
    SELECT *, list_sum([ranks[i + 1] * (choice >> i & 1) FOR i IN range(len(ranks))]) AS total
    FROM (SELECT *, unnest(range(1 << len(ranks))) AS choice FROM ranked)
), tested AS (
    SELECT model_a, model_b, len(ranks) AS k, observed, 2 / count(*) AS p_floor,
           least(1, 2 * avg((total <= observed)::INT), 2 * avg((total >= observed)::INT)) AS p_value
    FROM signs GROUP BY ALL
)
SELECT model_a, model_b, coalesce(k, 0)::INT AS folds, coalesce(observed, 0) AS w_plus, p_value, p_floor
FROM (SELECT DISTINCT model_a, model_b FROM differences) LEFT JOIN tested USING (model_a, model_b)
