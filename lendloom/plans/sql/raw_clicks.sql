SELECT * FROM clickstream
