"""Classifiers, anomaly detectors, hyperparameter tuning and model persistence."""
