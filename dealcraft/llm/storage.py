"""Intermediate tables in the shared checkpoint folder."""

from dealcraft.session import stored

__all__ = ["stored"]
