"""Tests for source file readers and write/read round trips of tables, extracts and documents."""
