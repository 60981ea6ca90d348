"""Fault injection that fails a job after its data is written but before it is committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from sitecast.sources.paths import SharedPath


@contextmanager
def stop_before_commit(where: str, after: int = 0) -> Iterator[None]:
    """Allow `after` commits to paths containing `where`, then fail the next. The block must raise the injected error."""
    original_create_marker = SharedPath.create_marker
    attempted_commits = []

    def create_marker_or_fail(path: SharedPath) -> None:
        if where in str(path):
            attempted_commits.append(str(path))
            if len(attempted_commits) > after:
                raise RuntimeError("stopped by the test")
        original_create_marker(path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(SharedPath, "create_marker", create_marker_or_fail)
        yield
