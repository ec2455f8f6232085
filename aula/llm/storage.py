"""Intermediate tables and archives in the folder that driver and executors share."""

from __future__ import annotations

from aula.session import new_run_dir as scratch_dir
from aula.session import stored

__all__ = ["scratch_dir", "stored"]
