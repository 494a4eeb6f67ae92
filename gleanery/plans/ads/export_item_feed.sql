SELECT * EXCLUDE (reject_reason) FROM {{validate_listing_items}} WHERE reject_reason IS NULL
