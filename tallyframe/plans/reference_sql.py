"""Reference SQL for the reports, used to test the Spark plans against DuckDB.

Each ``<name>.sql`` beside this module states what one query returns, in
DuckDB's dialect, over views named after the input tables. A file may refer
to another by writing ``{{other_name}}`` where a subquery goes; the reference
is expanded here, recursively.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_REF = re.compile(r"\{\{(\w+)\}\}")


@cache
def reference_sql(name: str) -> str:
    """The expanded reference SQL of query ``name``."""
    text = (_HERE / f"{name}.sql").read_text()
    return _REF.sub(lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
