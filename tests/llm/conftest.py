import pytest

from gustline.operators.skew import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING


@pytest.fixture
def as_if_huge(configure):
    """Disable size-based broadcasts and lower the hot key threshold to exercise the code paths for large data."""
    configure({BROADCAST_BYTES_SETTING: 0, TASK_ROWS_SETTING: 40})
