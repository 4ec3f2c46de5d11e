"""Fault injection for interrupted partition overwrites."""

from __future__ import annotations

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from windfare.sources.folders import Folders


@contextmanager
def stopping_between_delete_and_rename() -> Iterator[None]:
    """Fail the first overwrite of an existing partition between delete and rename, and expect the block to raise."""
    original_overwrite = Folders._overwrite

    def failing_overwrite(directory: Folders, df, column: str) -> None:
        partition_paths = [
            Path(directory.path, f"{column}={value}")
            for (value,) in df.select(column).distinct().collect()
        ]
        if not (existing_paths := [path for path in partition_paths if path.exists()]):
            return original_overwrite(directory, df, column)
        for path in existing_paths:
            shutil.rmtree(path)
        raise ConnectionError("stopped halfway")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped halfway"
    ):
        patch.setattr(Folders, "_overwrite", failing_overwrite)
        yield
