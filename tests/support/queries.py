"""Helper for parametrizing tests by query."""

import pytest

from histolake.plans.catalogue import Query


def parametrize_queries(
    *queries: Query, fixture: str = "result"
) -> pytest.MarkDecorator:
    """Run a test once per query, providing the query result through the given fixture."""
    return pytest.mark.parametrize(
        fixture, queries, indirect=True, ids=lambda query: query.__name__
    )
