import pytest

from wreckoner.operators import skew


@pytest.fixture
def without_broadcasts(monkeypatch, configure):
    """Force every lookup to use the salted shuffle join normally reserved for large tables."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 0.3)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
