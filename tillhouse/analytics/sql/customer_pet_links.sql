-- Every customer with their pet.
-- uses: dim_customer
SELECT first_name, last_name, country, pet_type, pet_breed FROM dim_customer NATURAL JOIN dim_pet
