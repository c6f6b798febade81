-- Staged against fact rows and revenue per source and month.
-- uses: described_sales
WITH staged AS (
    SELECT source, coalesce(left(sale_day::TEXT, 7), 'unknown') AS period, count(*) AS staged_rows,
           coalesce(sum(amount), 0) AS staged_amount
    FROM dated_feed
    GROUP BY ALL
), kept AS (
    SELECT source, left(sale_day::TEXT, 7) AS period, count(*) AS kept_rows, sum(amount) AS kept_amount
    FROM described_sales
    GROUP BY ALL
)
SELECT source, period, staged_rows, staged_amount::DOUBLE AS staged_revenue, coalesce(kept_rows, 0) AS fact_rows,
       coalesce(kept_amount, 0)::DOUBLE AS fact_revenue, staged_rows - fact_rows AS lost_rows,
       (staged_amount - coalesce(kept_amount, 0))::DOUBLE AS lost_revenue
FROM staged LEFT JOIN kept USING (source, period)
