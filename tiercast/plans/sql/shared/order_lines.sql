-- Each line once, if it says who paid how much and when.
SELECT DISTINCT * FROM purchase_lines WHERE customer_id IS NOT NULL AND booked_at IS NOT NULL AND amount IS NOT NULL
