"""Readers for landing zone files, and readers and writers for the lake's tables and documents."""
