-- The customer mart.
-- uses: described_sales
SELECT buyer.first_name || ' ' || buyer.last_name AS customer_name, buyer.email AS customer_email,
       buyer.country AS customer_country, pet.pet_type, sum(amount)::DOUBLE AS total_purchases,
       count(*) AS order_count, total_purchases / order_count AS avg_check,
       rank() OVER (ORDER BY sum(amount) DESC, buyer.email, buyer.first_name, buyer.last_name) AS purchase_rank
FROM described_sales
GROUP BY buyer, pet
