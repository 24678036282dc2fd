"""Tests that compare each query with its SQL or brute-force reference implementation."""
