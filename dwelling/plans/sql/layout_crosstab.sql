-- Mean unit price by district and rooms.
SELECT district,
    round(avg(unit_price) FILTER (WHERE rooms <= 1), 0) AS avg_1room,
    round(avg(unit_price) FILTER (WHERE rooms = 2), 0) AS avg_2room,
    round(avg(unit_price) FILTER (WHERE rooms = 3), 0) AS avg_3room,
    round(avg(unit_price) FILTER (WHERE NOT (rooms <= 3) OR rooms IS NULL), 0) AS avg_4plus
FROM listings WHERE city = :city GROUP BY district
