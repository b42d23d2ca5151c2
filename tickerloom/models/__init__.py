"""Forecasting and machine learning models."""
