"""Fault injection for testing how jobs recover after a mid-run failure."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopping(owner: object, name: str, on_call: int) -> Iterator[None]:
    """Patch a function to fail on call number ``on_call`` and assert that the enclosed block raises that failure."""
    original, calls = getattr(owner, name), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(name)
        if len(calls) == on_call:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        monkeypatch.setattr(owner, name, fail_on_nth_call)
        yield
