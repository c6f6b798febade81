-- Revenue growth per store country on a calendar without gaps.
-- uses: described_sales
WITH sold AS (
    SELECT store.country AS store_country, date_trunc('month', sale_day) AS start, sum(amount)::DOUBLE AS total
    FROM described_sales
    GROUP BY ALL
), calendar AS (
    SELECT store_country,
           unnest((SELECT generate_series(min(start), max(start), INTERVAL 1 MONTH) FROM sold)) AS start
    FROM (SELECT DISTINCT store_country FROM sold)
), months AS (
    SELECT store_country, start, coalesce(total, 0) AS revenue FROM calendar NATURAL LEFT JOIN sold
)
SELECT this.store_country, year(this.start)::INT AS year, month(this.start)::INT AS month, this.revenue,
       CASE WHEN last_month.revenue > 0 THEN this.revenue / last_month.revenue - 1 END AS mom_growth,
       CASE WHEN last_year.revenue > 0 THEN this.revenue / last_year.revenue - 1 END AS yoy_growth
FROM months this
LEFT JOIN months last_month
  ON last_month.store_country = this.store_country AND last_month.start = this.start - INTERVAL 1 MONTH
LEFT JOIN months last_year
  ON last_year.store_country = this.store_country AND last_year.start = this.start - INTERVAL 1 YEAR
