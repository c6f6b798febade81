-- Each message once.
SELECT DISTINCT * FROM sale_arrivals
