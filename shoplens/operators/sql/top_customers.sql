-- Top 50 customers by completed net revenue with dense revenue ranks.
WITH {clean_star}
FROM order_financials
SELECT customer_id, count(*) AS orders, CAST(sum(net_revenue) AS DOUBLE) AS net_revenue,
       CAST(dense_rank() OVER (ORDER BY sum(net_revenue) DESC) AS INTEGER) AS revenue_rank
WHERE status = 'completed'
GROUP BY customer_id
ORDER BY revenue_rank, customer_id
LIMIT 50
