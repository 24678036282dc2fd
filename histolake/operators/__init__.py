"""Domain-agnostic DataFrame operators used by the jobs in ``plans``."""
