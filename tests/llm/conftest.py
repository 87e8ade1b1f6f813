import pytest

from carsift.llm import exchange


@pytest.fixture
def tiny_shards(monkeypatch):
    """Lower the shard size and fan-out so that small corpora need many shards and a multi-hop shuffle."""
    monkeypatch.setattr(exchange, "SHARD_RECORDS", 400)
    monkeypatch.setattr(exchange, "FAN_OUT", 12)
