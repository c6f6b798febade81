-- The five supplier and category combinations with the most revenue.
-- uses: report_sales_by_supplier
SELECT * EXCLUDE (revenue_rank) FROM report_sales_by_supplier WHERE revenue_rank <= 5 ORDER BY revenue_rank
