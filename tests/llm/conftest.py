"""Fixtures for the corpus tests."""

import pytest

from funnelmill.llm import frames
from tests.support import spark_settings


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate a corpus whose findings are too large to broadcast."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test with both broadcast and shuffle joins between the findings and the corpus."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
