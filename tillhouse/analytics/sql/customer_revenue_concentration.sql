-- The cumulative share of revenue down the ranking of customers.
-- uses: described_sales
SELECT rank() OVER best_first AS purchase_rank, buyer.first_name, buyer.last_name, buyer.email,
       sum(amount)::DOUBLE AS revenue, (sum(sum(amount)) OVER best_first)::DOUBLE AS cumulative_revenue,
       cumulative_revenue / (sum(sum(amount)) OVER ())::DOUBLE AS cumulative_share
FROM described_sales
GROUP BY buyer
HAVING sum(amount) > 0
WINDOW best_first AS (ORDER BY sum(amount) DESC, buyer.customer_key)
