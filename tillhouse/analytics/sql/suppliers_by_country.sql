-- Revenue and supplier and category combinations per supplier country.
-- uses: described_sales
SELECT vendor.country AS supplier_country, count(DISTINCT [vendor.name, category.category_name]) AS supplier_count,
       sum(amount)::DOUBLE AS country_revenue
FROM described_sales
GROUP BY ALL
