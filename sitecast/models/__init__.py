"""Forecasters and classifiers. Training data stays in Spark; only small results such as sums and weights are collected."""
