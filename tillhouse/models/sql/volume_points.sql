-- The products that the volume model is fitted to.
-- uses: described_sales
SELECT product.rating, product.reviews, product.price, sum(quantity)::BIGINT AS units
FROM described_sales
WHERE product.rating > 0 AND product.price > 0
GROUP BY product
HAVING units IS NOT NULL
