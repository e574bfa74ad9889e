"""Statistical and machine-learning models. Data is processed on the executors; only models are collected."""
