SELECT * FROM rejected
