"""Fault injection: fail a job at a chosen write to simulate a node failure."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from reachmark.sources.tables import Table

MESSAGE = "planned crash"


@contextmanager
def crash_at(table: Table | type[Table], after_writing: bool = False) -> Iterator[None]:
    """Patch ``append`` on a table or table class to fail; assert the block raises that error."""
    original_append = table.append

    def failing_append(*args):
        if after_writing:
            original_append(*args)
        raise RuntimeError(MESSAGE)

    with patch.object(table, "append", failing_append), pytest.raises(
        Exception, match=MESSAGE
    ):
        yield
