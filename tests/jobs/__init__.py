"""Tests for job outputs and for behaviour on failure, interruption and rerun."""
