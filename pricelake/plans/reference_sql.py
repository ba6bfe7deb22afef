"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file beside the plans is a plain SQL statement over the
input tables registered as views under their own names.  Tests run it in
DuckDB and compare it with the Spark job.  ``@name@`` inside a statement
stands for the statement of ``name.sql`` (used for the shared daily prices).
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))


def statement(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return re.sub(r"@(\w+)@", lambda m: statement(m.group(1)), text)


def all_statements() -> dict[str, str]:
    return {f[:-4]: statement(f[:-4]) for f in sorted(os.listdir(_HERE))
            if f.endswith(".sql")}
