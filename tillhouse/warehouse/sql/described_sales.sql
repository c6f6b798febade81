-- One row per sale with its whole dimension rows, each as a struct.
-- uses: dated_feed, dim_customer, dim_pet, dim_seller, dim_product, dim_category, dim_store, dim_supplier
SELECT source, sale_day, sale_quantity AS quantity, sale_total_price AS total_price, amount,
       buyer, pet, seller, product, category, store, vendor
FROM dated_feed
JOIN dim_customer buyer
  ON [customer_first_name, customer_last_name, customer_email] = [buyer.first_name, buyer.last_name, buyer.email]
JOIN dim_pet pet USING (pet_key)
JOIN dim_seller seller
  ON [seller_first_name, seller_last_name, seller_email] = [seller.first_name, seller.last_name, seller.email]
JOIN dim_product product ON [product_name, product_brand] = [product.name, product.brand]
JOIN dim_category category USING (category_key)
JOIN dim_store store ON [store_name, store_city, store_country] = [store.name, store.city, store.country]
JOIN dim_supplier vendor ON [supplier_name, supplier_email] = [vendor.name, vendor.email]
WHERE sale_day IS NOT NULL AND COLUMNS('^(customer|seller)_(first_name|last_name|email)$') IS NOT NULL
