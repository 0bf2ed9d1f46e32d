SELECT measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
       quantile_cont(value, 0.25) AS q25, median(value) AS median, quantile_cont(value, 0.75) AS q75,
       max(value) AS maximum, count(*) FILTER (value < 0) AS negative_rows,
       if(measure = 'frequency', count(*) FILTER (value <> floor(value)), NULL) AS fractional_rows,
       if(measure = 'recency', count(*) FILTER (value > tenure), NULL) AS above_age_rows
FROM (
    SELECT tenure, unnest(['frequency', 'age', 'recency', 'monetary_value']) AS measure,
           unnest([purchases - 1, tenure, tenure - silence, aov]) AS value
    FROM customers
)
GROUP BY measure
