"""Scoring and segmentation models. Features are Spark aggregations, and MLlib fits the models on the cluster."""
