"""Operators: scaling, encoding, k-means, assignment, evaluation, outliers, sampling."""
