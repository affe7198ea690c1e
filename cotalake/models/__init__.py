"""Clustering, regression and classification models fitted on the full history."""
