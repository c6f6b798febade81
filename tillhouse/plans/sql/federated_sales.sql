-- The columns that the fact is made from, as the sources hold them.
-- uses: staged_rows
SELECT source, COLUMNS('^(customer|seller)_(first_name|last_name|email)$'), product_name, product_brand,
       store_name, store_city, store_country, supplier_name, supplier_email,
       COLUMNS('^sale_(date|quantity|total_price)$')
FROM staged_rows
