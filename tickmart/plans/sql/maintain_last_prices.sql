-- uses: last_prices
SELECT * EXCLUDE (stock_name) FROM last_prices
