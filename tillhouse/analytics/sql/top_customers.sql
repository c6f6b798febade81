-- The ten customers who spent the most.
-- uses: report_sales_by_customer
SELECT * EXCLUDE (customer_email, purchase_rank)
FROM report_sales_by_customer WHERE purchase_rank <= 10 ORDER BY purchase_rank
