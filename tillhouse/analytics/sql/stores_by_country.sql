-- Revenue and selling stores per country.
-- uses: described_sales
SELECT store.country AS store_country, sum(amount)::DOUBLE AS country_revenue,
       count(DISTINCT store.store_key) AS store_count
FROM described_sales
GROUP BY ALL
