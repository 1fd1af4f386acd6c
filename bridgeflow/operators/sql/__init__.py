"""Set-query statements (DuckDB dialect) that state what some reports return.

They are written in a different shape from the Spark code (an OR join instead of an
exploded equi-join, self-contained aggregates instead of windows where possible) and
serve as independent statements of the expected results in the test suite.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PART = re.compile(r"\{\{(\w+)((?:\|\w+=\w+)*)\}\}")


BUSINESS_ZONE = "'Asia/Tokyo'"


def statement(name: str, zone: str | None = None, parts: dict[str, str] | None = None) -> str:
    """The statement ``name``, with ``{{part}}`` references expanded recursively.

    ``{{part|a=b}}`` expands ``part`` with building block ``a`` replaced by ``b``;
    replacements apply to every level below.  ``zone`` replaces the business-day zone of
    the statements (Asia/Tokyo).
    """
    parts = dict(parts or {})
    text = (_HERE / f"{parts.get(name, name)}.sql").read_text()

    def expand(m: re.Match) -> str:
        inner = dict(parts)
        for pair in filter(None, m.group(2).split("|")):
            key, value = pair.split("=")
            inner[key] = value
        return f"(\n{statement(m.group(1), parts=inner)}\n)"

    text = _PART.sub(expand, text)
    if zone is not None:
        text = text.replace(BUSINESS_ZONE, f"'{zone}'")
    return text


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
