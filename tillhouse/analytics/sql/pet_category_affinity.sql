-- Sales by the owner's kind of pet and the animals the product is for.
-- uses: described_sales
SELECT *, order_count * sum(order_count) OVER ()
          / (sum(order_count) OVER (PARTITION BY pet_type) * sum(order_count) OVER (PARTITION BY pet_category)) AS lift
FROM (
    SELECT pet.pet_type, category.pet_category, count(*) AS order_count, sum(amount)::DOUBLE AS revenue
    FROM described_sales
    GROUP BY ALL
)
