"""Classifier fitting, scoring and evaluation with MLlib."""
