-- The staged rows that miss the fact table, with the first reason.
-- uses: valid_dates, dim_customer, dim_product
SELECT source, id, customer_email, seller_email, product_name, product_brand, sale_date, sale_total_price,
       CASE WHEN sale_day IS NULL THEN 'date'
            WHEN customer_first_name || customer_last_name || customer_email IS NULL THEN 'customer_key'
            WHEN seller_first_name || seller_last_name || seller_email IS NULL THEN 'seller_key'
            WHEN customer_key IS NULL THEN 'pet'
            WHEN product_key IS NULL THEN 'category' END AS reason
FROM staged_rows
LEFT JOIN valid_dates USING (sale_date)
LEFT JOIN dim_customer ON [customer_first_name, customer_last_name, customer_email] = [first_name, last_name, email]
LEFT JOIN dim_product ON [coalesce(product_name, ''), coalesce(product_brand, '')] = [name, brand]
WHERE reason IS NOT NULL
