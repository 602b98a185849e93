SELECT customer_id, recency_days, monetary, frequency, segment FROM rfm
