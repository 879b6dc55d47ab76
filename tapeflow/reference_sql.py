"""Reference SQL for queries, in the DuckDB dialect, used to test the Spark jobs.

Each `<name>.sql` file sits beside the code of the query it describes. A file
may embed another as `{{other}}`, which is replaced by that file's text so
that, for example, every report builds on the same minute-table SQL;
`{{other:table=view}}` embeds it with the table name `table` read as `view`.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_PART = re.compile(r"\{\{(\w+)(?::(\w+)=(\w+))?\}\}")


def _path(name: str) -> Path:
    matches = sorted(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(f"no reference SQL named {name}")
    return matches[0]


def available() -> list[str]:
    """Names of all reference SQL files in the package."""
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))


def reference_sql(name: str) -> str:
    """The SQL of `name` with embedded parts expanded."""
    text = _path(name).read_text()
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return _PART.sub(_embed, "\n".join(lines)).strip()


def _embed(match: re.Match) -> str:
    text = reference_sql(match.group(1))
    if match.group(2):
        text = re.sub(rf"\b{match.group(2)}\b", match.group(3), text)
    return text
