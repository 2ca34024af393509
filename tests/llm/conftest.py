from collections.abc import Iterator

import pytest

from tallywatch.llm.frames import BROADCAST_ROWS
from tests.helpers import setting


@pytest.fixture
def large_scale_joins(spark, small_hot_keys) -> Iterator[None]:
    """Force small inputs through the salted shuffle joins used for large inputs."""
    with setting(spark, BROADCAST_ROWS, "0"):
        yield
