-- Both sources with common types and defaults.
-- uses: staged_rows
SELECT * REPLACE (
    coalesce(customer_country, '') AS customer_country,
    coalesce(customer_postal_code, '') AS customer_postal_code,
    coalesce(customer_pet_type, '') AS customer_pet_type,
    coalesce(customer_pet_name, '') AS customer_pet_name,
    coalesce(customer_pet_breed, '') AS customer_pet_breed,
    coalesce(seller_country, '') AS seller_country,
    coalesce(seller_postal_code, '') AS seller_postal_code,
    coalesce(product_name, '') AS product_name,
    coalesce(product_category, '') AS product_category,
    coalesce(store_name, '') AS store_name,
    coalesce(store_location, '') AS store_location,
    coalesce(store_city, '') AS store_city,
    coalesce(store_state, '') AS store_state,
    coalesce(store_country, '') AS store_country,
    coalesce(store_phone, '') AS store_phone,
    coalesce(store_email, '') AS store_email,
    coalesce(pet_category, '') AS pet_category,
    coalesce(product_color, '') AS product_color,
    coalesce(product_size, '') AS product_size,
    coalesce(product_brand, '') AS product_brand,
    coalesce(product_material, '') AS product_material,
    coalesce(product_description, '') AS product_description,
    coalesce(product_reviews, 0) AS product_reviews,
    coalesce(product_release_date, '') AS product_release_date,
    coalesce(product_expiry_date, '') AS product_expiry_date,
    coalesce(supplier_name, '') AS supplier_name,
    coalesce(supplier_contact, '') AS supplier_contact,
    coalesce(supplier_email, '') AS supplier_email,
    coalesce(supplier_phone, '') AS supplier_phone,
    coalesce(supplier_address, '') AS supplier_address,
    coalesce(supplier_city, '') AS supplier_city,
    coalesce(supplier_country, '') AS supplier_country
)
FROM staged_rows
