-- Return records whose order exists.
WITH {clean_star}
SELECT * FROM clean_returns
