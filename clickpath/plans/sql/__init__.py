"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each file is one query over views named after the input tables. They are
written independently of the Spark plans, as brute-force statements of the
result, and the test-suite compares the jobs with them.
"""

from __future__ import annotations

import re
from importlib import resources


_INCLUDE = re.compile(r"@([a-z0-9_]+)@")


def load(name: str) -> str:
    """The SQL of ``name``; ``@other@`` is replaced by the SQL of ``other`` in parentheses."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: "(\n" + load(m.group(1)) + "\n)", text)


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
