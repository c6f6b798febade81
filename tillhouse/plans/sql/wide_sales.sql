-- One flat row per sale.
-- uses: described_sales
SELECT sale_day AS full_date, buyer.email AS customer_email, buyer.country AS customer_country, pet.pet_type,
       seller.email AS seller_email, product.name AS product_name, product.brand AS product_brand,
       category.category_name, category.pet_category, store.name AS store_name, store.city AS store_city,
       store.country AS store_country, vendor.name AS supplier_name, vendor.country AS supplier_country,
       quantity, total_price, year(sale_day)::INT AS year, month(sale_day)::INT AS month
FROM described_sales
