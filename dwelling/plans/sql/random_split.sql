-- Hash split of the modelled listings.
SELECT hhid, ('0x' || left(md5('split:' || hhid::VARCHAR), 8))::UBIGINT / 4294967296.0 < 0.2 AS is_test
FROM listings WHERE city = :city AND unit_price IS NOT NULL
