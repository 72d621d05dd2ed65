"""Fault injection for simulating an application crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ordermill.storage.files import Folder


@contextmanager
def stopped_before_commit_of(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to the table, then fail the next one after its rows are written."""
    original_create_text = Folder.create_text
    commit_attempts = []

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.location.endswith(f"/{table}"):
            commit_attempts.append(name)
            if len(commit_attempts) > after:
                raise RuntimeError("stopped by the test")
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", create_text_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
