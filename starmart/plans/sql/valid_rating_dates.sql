SELECT DISTINCT date AS date_text, full_date FROM staging_dated
