"""Intermediate tables in the shared folder of the session."""

from ladle.session import stored

__all__ = ["stored"]
