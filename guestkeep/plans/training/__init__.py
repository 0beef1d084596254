"""Churn model training pipeline: split the master table, preprocess, fit, tune and score.

The split, prepare and train stages each read the previous stage's saved output, so they can run as
separate applications. Jobs that take a ``data_dir`` run the upstream stages first.
"""
