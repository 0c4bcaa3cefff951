import pytest

from citydesk.operators import lookup


@pytest.fixture(scope="session")
def corpus(data) -> str:
    """An input folder with documents, pages, labels and a benchmark."""
    return str(data / "sf0.01")


@pytest.fixture
def nothing_is_small(monkeypatch, like_a_cluster):
    """Force the code paths used for tables that are too large to broadcast."""
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", -1)
