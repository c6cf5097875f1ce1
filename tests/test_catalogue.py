"""Tests that the query catalogue and its documentation stay in sync."""

import re
from pathlib import Path

from tillwatch.catalogue import discover_queries

DOCS_DIR = Path(__file__).parents[1] / "docs"


def test_every_named_query_is_documented():
    documented = re.findall(
        r"^### (\w+)$",
        (DOCS_DIR / "queries.md").read_text(encoding="utf-8"),
        re.MULTILINE,
    )
    assert documented == list(discover_queries())
