-- Orders, revenue, and late and undated postings per store country and UTC hour.
-- uses: dated_messages
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, coalesce(store_country, '') AS store_country,
       count(*) AS order_count, sum(sale_total_price)::DOUBLE AS revenue,
       count(*) FILTER (sale_day < make_timestamp(epoch_us(sent_at))::DATE) AS late_count,
       count(*) FILTER (sale_day IS NULL) AS undated_count
FROM dated_messages
GROUP BY 1, 2
