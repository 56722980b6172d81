"""The session fixture of the other tests."""

from tests.conftest import spark  # the fixture is found by its name

__all__ = ["spark"]
