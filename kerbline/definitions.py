"""Plain SQL definitions of the jobs' results, in DuckDB's dialect, which the tests compare with.

Each is a `.sql` file beside the code that computes the same thing. They are written for clarity and
not for scale, and may select from one another by file name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """One self-contained query over the input tables."""
    steps = [
        f"{step} AS (\n{_read_sql_file(step)})" for step in dict.fromkeys(_steps(name))
    ]
    return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM {name}"


def _steps(name: str) -> list[str]:
    """The definitions that `name` selects from, each after those it needs itself, then `name`."""
    used = [
        found
        for found in re.findall(r"(?:FROM|JOIN) (\w+)", _read_sql_file(name))
        if found in _SQL_FILES
    ]
    return [step for found in used for step in _steps(found)] + [name]


def _read_sql_file(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
