WITH forecasts AS (
    SELECT cutoff, customer_id, holdout_spend AS actual, holdout_spend > 0 AS bought,
           unnest(['persistence', 'first_order', 'last_order']) AS baseline,
           unnest([past_year_spend, first_order_value, last_order_value]) AS forecast
    FROM histories
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY cutoff, baseline) AS n,
           row_number() OVER (PARTITION BY cutoff, baseline ORDER BY forecast DESC, customer_id) AS falling,
           rank() OVER f + count(*) OVER f AS x, rank() OVER a + count(*) OVER a AS y,
           rank() OVER bf + count(*) OVER bf AS buyer_x, rank() OVER ba + count(*) OVER ba AS buyer_y
    FROM forecasts
    WINDOW f AS (PARTITION BY cutoff, baseline ORDER BY forecast),
           a AS (PARTITION BY cutoff, baseline ORDER BY actual),
           bf AS (PARTITION BY cutoff, baseline, bought ORDER BY forecast),
           ba AS (PARTITION BY cutoff, baseline, bought ORDER BY actual)
)
SELECT cutoff, baseline, count(*) AS customers, count(*) FILTER (bought) AS buyers,
       nullif(corr(x, y), 'NaN') AS spearman, nullif(corr(buyer_x, buyer_y) FILTER (bought), 'NaN') AS spearman_buyers,
       sum(if(falling <= greatest(1, n // 10), actual, 0)) / nullif(sum(actual), 0) AS top_decile_capture,
       avg(abs(forecast - actual)) AS mae
FROM ranked GROUP BY cutoff, baseline
