-- Order lines whose order exists, repeats kept.
WITH {clean_star}
SELECT * FROM clean_order_lines
