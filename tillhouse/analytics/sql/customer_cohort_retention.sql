-- Each month's new customers in the months that follow.
-- uses: described_sales
WITH placed AS (
    SELECT buyer.customer_key, amount, sale_day,
           date_trunc('month', min(sale_day) OVER (PARTITION BY buyer.customer_key))::DATE AS cohort_month
    FROM described_sales
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, sale_day)::INT AS months_since,
       count(DISTINCT customer_key) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
       sum(amount)::DOUBLE AS revenue
FROM placed NATURAL JOIN sizes
GROUP BY cohort_month, months_since, cohort_size
