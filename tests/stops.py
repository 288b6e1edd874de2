"""Fault injection helpers for testing job restarts."""

from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch


class Stopped(Exception):
    """Raised to simulate an application crash."""


def inject_failure(
    target_class: type, method_name: str, call: int = 1, after: bool = False
) -> AbstractContextManager:
    """Return a patch that raises ``Stopped`` just before, or ``after``, invocation number ``call`` of a method."""
    original = getattr(target_class, method_name)
    call_counter = count(1)

    def wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    return patch.object(target_class, method_name, wrapper)
