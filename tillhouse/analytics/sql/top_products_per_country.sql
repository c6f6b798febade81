-- The ten products with the most revenue per store country and year.
-- uses: described_sales
SELECT store_country, year,
       rank() OVER (PARTITION BY store_country, year ORDER BY revenue DESC, product_name, product_brand)
           AS revenue_rank,
       product_name, product_brand, revenue
FROM (
    SELECT store.country AS store_country, year(sale_day)::INT AS year, product.name AS product_name,
           product.brand AS product_brand, sum(amount)::DOUBLE AS revenue
    FROM described_sales
    GROUP BY ALL
)
QUALIFY revenue_rank <= 10
