-- Verified listing locations of all accounts.
SELECT DISTINCT * FROM listing_locations_flat WHERE is_verified
