"""Fault injection for testing job failures."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


@contextmanager
def failing_once(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method to raise ``OSError`` instead of running on call number ``call`` (1-based)."""
    original = getattr(owner, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise OSError("storage is unreachable")
        return original(*args, **kwargs)

    with patch.object(owner, method, wrapper):
        yield
