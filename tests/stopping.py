"""Fault injection to simulate a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from barolake.sources.files import StoragePath


@contextmanager
def stopped_before_move(into: str, after: int = 0) -> Iterator[None]:
    """Fail the enclosed job on a rename whose target path contains ``into``.

    The first ``after`` matching renames still succeed.
    """
    original_rename = StoragePath.rename
    matched_targets = []

    def rename_or_fail(source: StoragePath, target: StoragePath) -> None:
        if into in str(target):
            matched_targets.append(target)
            if len(matched_targets) > after:
                raise OSError("stopped by the test")
        original_rename(source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoragePath, "rename", rename_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
