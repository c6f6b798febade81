-- The fact table without its sale keys, which may be given in any order.
-- uses: described_sales
SELECT buyer.customer_key, seller.seller_key, product.product_key, store.store_key, vendor.supplier_key,
       strftime(sale_day, '%Y%m%d')::INT AS date_key, quantity, total_price
FROM described_sales
