"""DuckDB SQL that states what some jobs return, over the same Parquet tables
registered as views under their names.  Used by the tests as an independent
check of the Spark plans.

A statement may build on others: a line ``-- uses: name, ...`` names statements of
this package (or shared pieces in ``parts/``) that it reads as tables.  They are
put in front as common table expressions, dependencies first.
"""

from __future__ import annotations

import re
from importlib import resources

USES = re.compile(r"^--\s*uses:\s*(.+)$", re.M)


def _texts() -> tuple[dict[str, str], dict[str, str]]:
    root = resources.files(__package__)
    statements = {e.name[:-4]: e.read_text() for e in root.iterdir() if e.name.endswith(".sql")}
    parts = {e.name[:-4]: e.read_text() for e in root.joinpath("parts").iterdir()
             if e.name.endswith(".sql")}
    return statements, parts


def _uses(text: str) -> list[str]:
    return [n.strip() for m in USES.findall(text) for n in m.split(",") if n.strip()]


def _compose(name: str, texts: dict[str, str]) -> str:
    order: list[str] = []

    def visit(n: str, trail: tuple[str, ...]) -> None:
        if n in trail:
            raise ValueError(f"statements use each other in a cycle: {' -> '.join(trail + (n,))}")
        for dep in _uses(texts[n]):
            visit(dep, trail + (n,))
        if n not in order:
            order.append(n)

    visit(name, ())
    deps = order[:-1]
    if not deps:
        return texts[name]
    ctes = ",\n".join(f"{d} AS (\n{texts[d]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{texts[name]}\n)"


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, one ``<job>.sql`` file each in this package."""
    statements, parts = _texts()
    texts = {**parts, **statements}
    return {name: _compose(name, texts) for name in sorted(statements)}
