SELECT month_key, revenue, order_count FROM monthly ORDER BY month_key
