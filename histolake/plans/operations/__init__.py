"""Operational monitoring for the lake: landing zone inventory, job outcomes and schema drift."""
