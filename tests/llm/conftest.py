import pytest

from fairlake.llm import lookups
from fairlake.operators import joins
from fairlake.session import temporary_settings
from tests.support import LARGE_DATA_CONF


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large inputs: disable broadcast joins and salt keys with only a few dozen rows."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "SAMPLE_SHARE", 1.0)
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield
