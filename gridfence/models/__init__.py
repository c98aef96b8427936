"""Models trained on the tables. Spark aggregates the training data; only parameters are collected."""
