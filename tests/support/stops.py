"""Fault injection helpers that simulate a job crashing around a table commit."""

import contextlib
import itertools
from unittest import mock

import pytest

from framemill.sinks.tables import Table


def stop_before_commit(table="", after=0):
    """Inject and expect a failure after a table's data is written but before it is committed."""
    return _inject_write_failure("_commit", table, after)


def stop_after_commit(table="", after=0):
    """Inject and expect a failure after a table commit, before a stream checkpoints its batch."""
    return _inject_write_failure("publish", table, after)


@contextlib.contextmanager
def _inject_write_failure(step, table, after):
    """Let `after` writes to locations ending in `table` succeed, then fail the next at `step`."""
    original_method = getattr(Table, step)
    write_counter = itertools.count()

    def fail_or_delegate(self, *args):
        if self.location.endswith(table) and next(write_counter) == after:
            raise RuntimeError("stopped by the test")
        return original_method(self, *args)

    with mock.patch.object(Table, step, fail_or_delegate):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
