-- Latest against previous snapshot price.
SELECT * FROM price_change
