-- uses: quote_outcomes collect_quotes
SELECT collection_id, outcome, stock_code, price_at, current_price
FROM quote_outcomes LEFT JOIN collect_quotes USING (collection_id)
