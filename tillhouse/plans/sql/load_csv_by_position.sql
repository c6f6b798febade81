-- The rows that source A's files load.
-- uses: accepted_records
SELECT
    cells['id']::BIGINT AS id,
    cells['customer_first_name'] AS customer_first_name,
    cells['customer_last_name'] AS customer_last_name,
    cells['customer_age']::INT AS customer_age,
    cells['customer_email'] AS customer_email,
    cells['customer_country'] AS customer_country,
    cells['customer_postal_code'] AS customer_postal_code,
    cells['customer_pet_type'] AS customer_pet_type,
    cells['customer_pet_name'] AS customer_pet_name,
    cells['customer_pet_breed'] AS customer_pet_breed,
    cells['seller_first_name'] AS seller_first_name,
    cells['seller_last_name'] AS seller_last_name,
    cells['seller_email'] AS seller_email,
    cells['seller_country'] AS seller_country,
    cells['seller_postal_code'] AS seller_postal_code,
    cells['product_name'] AS product_name,
    cells['product_category'] AS product_category,
    cells['product_price']::DECIMAL(10, 2) AS product_price,
    cells['product_quantity']::INT AS product_quantity,
    cells['sale_date'] AS sale_date,
    cells['sale_customer_id']::BIGINT AS sale_customer_id,
    cells['sale_seller_id']::BIGINT AS sale_seller_id,
    cells['sale_product_id']::BIGINT AS sale_product_id,
    cells['sale_quantity']::INT AS sale_quantity,
    cells['sale_total_price']::DECIMAL(10, 2) AS sale_total_price,
    cells['store_name'] AS store_name,
    cells['store_location'] AS store_location,
    cells['store_city'] AS store_city,
    cells['store_state'] AS store_state,
    cells['store_country'] AS store_country,
    cells['store_phone'] AS store_phone,
    cells['store_email'] AS store_email,
    cells['pet_category'] AS pet_category,
    cells['product_weight']::DECIMAL(10, 2) AS product_weight,
    cells['product_color'] AS product_color,
    cells['product_size'] AS product_size,
    cells['product_brand'] AS product_brand,
    cells['product_material'] AS product_material,
    cells['product_description'] AS product_description,
    cells['product_rating']::DECIMAL(3, 1) AS product_rating,
    cells['product_reviews']::INT AS product_reviews,
    cells['product_release_date'] AS product_release_date,
    cells['product_expiry_date'] AS product_expiry_date,
    cells['supplier_name'] AS supplier_name,
    cells['supplier_contact'] AS supplier_contact,
    cells['supplier_email'] AS supplier_email,
    cells['supplier_phone'] AS supplier_phone,
    cells['supplier_address'] AS supplier_address,
    cells['supplier_city'] AS supplier_city,
    cells['supplier_country'] AS supplier_country
FROM accepted_records
WHERE source = 'a'
