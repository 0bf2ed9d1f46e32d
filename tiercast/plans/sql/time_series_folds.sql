WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY booked_at, line_id) AS place, count(*) OVER () AS n
    FROM (SELECT DISTINCT * FROM purchase_lines WHERE booked_at IS NOT NULL)
), sides AS (
    SELECT *, place > n - (6 - fold) * (n // 6) AS validated
    FROM ordered, range(1, 6) AS folds(fold) WHERE n >= 6 AND place <= n - (5 - fold) * (n // 6)
)
SELECT fold::INT AS fold, count(*) FILTER (NOT validated) AS train_rows, count(*) FILTER (validated) AS val_rows,
       arg_min(line_id, place) FILTER (validated) AS first_line_id, arg_max(line_id, place) AS last_line_id,
       (min(booked_at) FILTER (validated))::DATE AS val_from, max(booked_at)::DATE AS val_to,
       coalesce(sum(amount) FILTER (NOT validated), 0)::DOUBLE AS train_amount,
       coalesce(sum(amount) FILTER (validated), 0)::DOUBLE AS val_amount
FROM sides GROUP BY fold
