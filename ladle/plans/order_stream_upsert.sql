-- uses: orders_latest_version
SELECT * FROM orders_latest_version
