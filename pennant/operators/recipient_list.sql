-- Active addresses sorted by code point and joined with ';'.
SELECT COALESCE(string_agg(email, ';' ORDER BY email COLLATE "binary"), '') AS recipients
FROM email_list WHERE is_active = 1 AND email IS NOT NULL;
