SELECT (1 + len([edge FOR edge IN edges IF edge < purchases * aov]))::INT AS quintile,
       count(*) FILTER (loyalty = 1) AS enrolled, count(*) FILTER (loyalty = 0) AS not_enrolled,
       median(target) FILTER (loyalty = 1) AS median_enrolled,
       median(target) FILTER (loyalty = 0) AS median_not_enrolled,
       median_enrolled / median_not_enrolled - 1 AS uplift
FROM complete_customers, (SELECT quantile_cont(purchases * aov, [0.2, 0.4, 0.6, 0.8]) AS edges FROM complete_customers)
GROUP BY quintile
