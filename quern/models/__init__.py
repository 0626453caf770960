"""Model training and inference. Rows stay on the executors; only parameters and aggregate statistics are collected."""
