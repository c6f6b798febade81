-- The five stores with the most revenue.
-- uses: report_sales_by_store
SELECT * EXCLUDE (store_state, order_count, revenue_rank)
FROM report_sales_by_store WHERE revenue_rank <= 5 ORDER BY revenue_rank
