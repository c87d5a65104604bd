"""Reference SQL kept beside the jobs, used by the tests as an independent statement of results.

A file may embed another as a subquery by naming it in braces, for example ``{field_mix}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def reference_sql(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` next to this module, with includes expanded."""
    text = (_HERE / f"{name}.sql").read_text()

    def expand(m: re.Match) -> str:
        inner = m.group(1)
        if (_HERE / f"{inner}.sql").exists():
            return reference_sql(inner)
        return m.group(0)

    return _INCLUDE.sub(expand, text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
