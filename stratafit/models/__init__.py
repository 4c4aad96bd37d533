"""Additive-effect and factor models for numeric labels, and four classifiers."""
