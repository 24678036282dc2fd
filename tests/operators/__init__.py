"""Operator tests on synthetic data, checked against NumPy or plain Python references."""
