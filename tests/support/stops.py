"""Fault injection: fail a job after its data files are written but before the write is committed."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from loanbook.sources.files import Folder


@contextmanager
def stop_at(write: str) -> Iterator[None]:
    """Fail the first write whose marker file path contains ``write``, and assert that the block raises."""
    original_touch = Folder.touch

    def failing_touch(folder: Folder, name: str) -> None:
        if write in f"{folder.path}/{name}":
            raise RuntimeError("stopped by the test")
        original_touch(folder, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "touch", failing_touch)
        yield
