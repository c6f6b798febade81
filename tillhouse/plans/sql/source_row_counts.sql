-- The rows of both sources and of the fact table.
-- uses: described_sales
SELECT 'staging_a' AS source, count(*) AS row_count FROM staging_a
UNION ALL SELECT 'staging_b', count(*) FROM staging_b
UNION ALL SELECT 'fact_sales', count(*) FROM described_sales
