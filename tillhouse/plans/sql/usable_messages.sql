-- The messages with a valid date and a complete customer and seller.
-- uses: dated_messages
FROM dated_messages
WHERE sale_day IS NOT NULL AND COLUMNS('^(customer|seller)_(first_name|last_name|email)$') IS NOT NULL
