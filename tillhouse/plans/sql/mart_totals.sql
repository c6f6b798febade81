-- Rows, revenue and greatest rank of each mart. Every mart must carry the revenue of all sales.
-- uses: report_sales_by_customer, report_sales_by_time, report_sales_by_store, report_sales_by_supplier
-- uses: report_product_quality
SELECT table_name, row_count, (SELECT sum(amount)::DOUBLE FROM described_sales) AS revenue, max_rank
FROM (
    SELECT 'report_sales_by_product', count(*), max(revenue_rank) FROM report_sales_by_product
    UNION ALL SELECT 'report_sales_by_customer', count(*), max(purchase_rank) FROM report_sales_by_customer
    UNION ALL SELECT 'report_sales_by_time', count(*), NULL FROM report_sales_by_time
    UNION ALL SELECT 'report_sales_by_store', count(*), max(revenue_rank) FROM report_sales_by_store
    UNION ALL SELECT 'report_sales_by_supplier', count(*), max(revenue_rank) FROM report_sales_by_supplier
    UNION ALL SELECT 'report_product_quality', count(*), max(quality_rank) FROM report_product_quality
) measured(table_name, row_count, max_rank)
