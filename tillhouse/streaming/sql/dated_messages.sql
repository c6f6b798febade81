-- Each message once, with its day, null if it has none.
-- uses: distinct_messages, valid_dates
FROM distinct_messages LEFT JOIN valid_dates USING (sale_date)
