SELECT d.customer_id, d.country, d.first_purchase_date, d.last_purchase_date, d.customer_segment,
  r.recency_days, r.frequency, r.monetary
FROM dim_customer d JOIN rfm r USING (customer_id)
