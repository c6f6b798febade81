-- Column-wise maxima per supplier.
-- uses: conformed_feed
SELECT rank() OVER (ORDER BY supplier_name, supplier_email) AS supplier_key,
       max(COLUMNS('^supplier_(.*)$')) AS "\1"
FROM conformed_feed
GROUP BY supplier_name, supplier_email
