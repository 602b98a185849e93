SELECT * FROM rfm
