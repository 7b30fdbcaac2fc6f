"""What the queries return, stated plainly in DuckDB SQL; the tests compare the two.

In a file, ``{{name}}`` stands for the text of ``name.sql`` in parentheses.
"""

from __future__ import annotations

import re
from importlib.resources import files


def has_sql_file(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def statement(name: str) -> str:
    """The self-contained text of ``name.sql``, to run over views named after the tables."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda used: f"(\n{statement(used[1])})", text)
