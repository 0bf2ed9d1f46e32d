-- Customers that need no cleaning.
SELECT * FROM customers
WHERE purchases > 0 AND aov > 0 AND tenure > 0 AND silence > 0 AND diversity > 0 AND target > 0 AND loyalty IS NOT NULL
