"""Fault injection helpers that simulate a node failure partway through a write."""

from unittest.mock import patch

from chaintape.sources import files
from chaintape.sources.tables import Table


class SimulatedFailure(Exception):
    """Raised to simulate a job crash."""


def fail_after_partial_write(
    method: str = "write", written: str = "hash(download_ts) % 2 = 0"
):
    """Return a patch that makes a table write store only rows matching ``written``, then fail."""
    original = getattr(Table, method)

    def write_subset_then_fail(table, df, *args):
        original(table, df.filter(written), *args)
        raise SimulatedFailure

    return patch.object(Table, method, write_subset_then_fail)


def fail_after_first_file(path_substring: str = ""):
    """Return a patch that fails an append after one file moves to a path containing ``path_substring``."""
    original = files.move_once

    def move_then_fail(spark, source, target):
        original(spark, source, target)
        if path_substring in target:
            raise SimulatedFailure

    return patch.object(files, "move_once", move_then_fail)
