-- Subscriber rows that receive the recap.
SELECT * FROM email_list WHERE is_active = 1;
