-- Latest state of every listing.
SELECT * FROM listings
