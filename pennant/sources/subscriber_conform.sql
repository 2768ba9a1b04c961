-- Accepted subscriber rows: an address that is present, not empty and at most 255 characters.
SELECT email, is_active, is_test_email, added_at, modified_at
FROM email_list
WHERE email IS NOT NULL AND email <> '' AND length(email) <= 255;
