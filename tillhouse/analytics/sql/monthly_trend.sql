-- The time mart in calendar order.
-- uses: report_sales_by_time
FROM report_sales_by_time ORDER BY ALL
