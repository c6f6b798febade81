-- The feed with each row's day, null if it has none, and its total to the cent.
-- uses: conformed_feed, valid_dates
SELECT *, sale_total_price::DECIMAL(18, 2) AS amount
FROM conformed_feed LEFT JOIN valid_dates USING (sale_date)
