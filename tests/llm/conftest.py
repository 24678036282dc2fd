import pytest


@pytest.fixture
def joins(request, monkeypatch) -> None:
    """Force the shuffle join path, even for small tables, when parametrized with 'shuffled'."""
    if request.param == "shuffled":
        monkeypatch.setattr("histolake.operators.joins.BROADCAST_ROWS", -1)
