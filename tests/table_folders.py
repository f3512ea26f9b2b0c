"""Where the test tables are."""

from __future__ import annotations

import os


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from the TEST_DATA_DIR environment variable."""
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(data_root(), scale)
