-- The rows of both sources with their values unchanged. Fractions widen to double.
SELECT 'a' AS source, * FROM staging_a
UNION ALL BY NAME
SELECT 'b' AS source, * FROM staging_b
