-- Customers with canonical country spelling and filled channels.
WITH {clean_star}
SELECT * FROM clean_customers
