-- The rows that source B's files load.
-- uses: accepted_records
SELECT
    coalesce(cells['id']::BIGINT, 0) AS id,
    coalesce(cells['customer_first_name'], '') AS customer_first_name,
    coalesce(cells['customer_last_name'], '') AS customer_last_name,
    coalesce(cells['customer_age']::INT, 0) AS customer_age,
    coalesce(cells['customer_email'], '') AS customer_email,
    coalesce(cells['customer_country'], '') AS customer_country,
    coalesce(cells['customer_postal_code'], '') AS customer_postal_code,
    coalesce(cells['customer_pet_type'], '') AS customer_pet_type,
    coalesce(cells['customer_pet_name'], '') AS customer_pet_name,
    coalesce(cells['customer_pet_breed'], '') AS customer_pet_breed,
    coalesce(cells['seller_first_name'], '') AS seller_first_name,
    coalesce(cells['seller_last_name'], '') AS seller_last_name,
    coalesce(cells['seller_email'], '') AS seller_email,
    coalesce(cells['seller_country'], '') AS seller_country,
    coalesce(cells['seller_postal_code'], '') AS seller_postal_code,
    coalesce(cells['product_name'], '') AS product_name,
    coalesce(cells['product_category'], '') AS product_category,
    coalesce(cells['product_price']::DOUBLE, 0) AS product_price,
    coalesce(cells['product_quantity']::INT, 0) AS product_quantity,
    coalesce(cells['sale_date'], '') AS sale_date,
    coalesce(cells['sale_customer_id']::BIGINT, 0) AS sale_customer_id,
    coalesce(cells['sale_seller_id']::BIGINT, 0) AS sale_seller_id,
    coalesce(cells['sale_product_id']::BIGINT, 0) AS sale_product_id,
    coalesce(cells['sale_quantity']::INT, 0) AS sale_quantity,
    coalesce(cells['sale_total_price']::DOUBLE, 0) AS sale_total_price,
    coalesce(cells['store_name'], '') AS store_name,
    coalesce(cells['store_location'], '') AS store_location,
    coalesce(cells['store_city'], '') AS store_city,
    coalesce(cells['store_state'], '') AS store_state,
    coalesce(cells['store_country'], '') AS store_country,
    coalesce(cells['store_phone'], '') AS store_phone,
    coalesce(cells['store_email'], '') AS store_email,
    coalesce(cells['pet_category'], '') AS pet_category,
    coalesce(cells['product_weight']::DOUBLE, 0) AS product_weight,
    coalesce(cells['product_color'], '') AS product_color,
    coalesce(cells['product_size'], '') AS product_size,
    coalesce(cells['product_brand'], '') AS product_brand,
    coalesce(cells['product_material'], '') AS product_material,
    coalesce(cells['product_description'], '') AS product_description,
    coalesce(cells['product_rating']::DOUBLE, 0) AS product_rating,
    coalesce(cells['product_reviews']::INT, 0) AS product_reviews,
    coalesce(cells['product_release_date'], '') AS product_release_date,
    coalesce(cells['product_expiry_date'], '') AS product_expiry_date,
    coalesce(cells['supplier_name'], '') AS supplier_name,
    coalesce(cells['supplier_contact'], '') AS supplier_contact,
    coalesce(cells['supplier_email'], '') AS supplier_email,
    coalesce(cells['supplier_phone'], '') AS supplier_phone,
    coalesce(cells['supplier_address'], '') AS supplier_address,
    coalesce(cells['supplier_city'], '') AS supplier_city,
    coalesce(cells['supplier_country'], '') AS supplier_country
FROM accepted_records
WHERE source = 'b'
