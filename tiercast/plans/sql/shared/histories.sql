-- Every buyer's past and following year, at each of five cut-offs.
WITH dated AS (
    SELECT *, booked_at < cutoff AS past
    FROM order_lines,
         unnest(['2023-01-01', '2023-04-01', '2023-07-01', '2023-10-01', '2024-01-01']::DATE[]) AS days(cutoff)
), baskets AS (
    SELECT cutoff, customer_id, order_id, min(booked_at) FILTER (amount > 0) AS ordered_at, sum(amount) AS value
    FROM dated WHERE past GROUP BY ALL HAVING ordered_at IS NOT NULL
), buyers AS (
    SELECT cutoff, customer_id, count(*) AS order_count, min(ordered_at)::DATE AS first_purchase,
           first(value ORDER BY ordered_at, order_id)::DOUBLE AS first_order_value,
           last(value ORDER BY ordered_at, order_id)::DOUBLE AS last_order_value
    FROM baskets GROUP BY ALL
), spends AS (
    SELECT cutoff, customer_id, (max(booked_at) FILTER (past AND amount > 0))::DATE AS last_purchase,
           sum(if(past, amount, 0))::DOUBLE AS spend,
           sum(if(past AND booked_at >= cutoff - INTERVAL 12 MONTH, amount, 0))::DOUBLE AS past_year_spend,
           sum(if(NOT past AND booked_at < cutoff + INTERVAL 12 MONTH, amount, 0))::DOUBLE AS holdout_spend
    FROM dated GROUP BY ALL
)
SELECT * FROM buyers JOIN spends USING (cutoff, customer_id)
