"""Regression and classification models, fitted by scanning a DataFrame."""
