-- What a run publishes.
SELECT * FROM customer_features
