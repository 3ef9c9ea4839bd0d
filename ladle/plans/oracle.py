"""DuckDB SQL that states what each job returns, as an independent check of the Spark plans.

Each ``<job>.sql`` file beside this module is one query over the raw tables
(registered as views under their table names). A file may start with a line
``-- uses: a, b`` naming other files whose queries it reads as CTEs; they are
stitched in dependency order so every returned statement is self-contained.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def _body(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def _uses(sql: str) -> list[str]:
    first = sql.lstrip().splitlines()[0] if sql.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _strip(sql: str) -> str:
    lines = [ln for ln in sql.strip().splitlines() if not ln.startswith("-- uses:")]
    return "\n".join(lines).rstrip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(_body(name)):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str) -> str:
    """The self-contained DuckDB statement for ``name``."""
    order: list[str] = []
    _order(name, order)
    ctes = [f"{dep} AS (\n{_strip(_body(dep))}\n)" for dep in order[:-1]]
    main = _strip(_body(name))
    if ctes and main.lstrip().upper().startswith("WITH "):
        main = main.lstrip()[len("WITH "):]
        return f"WITH {', '.join(ctes)},\n{main}\n"
    return (f"WITH {', '.join(ctes)}\n{main}" if ctes else main) + "\n"


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every job with a SQL statement."""
    return {p.stem: statement(p.stem) for p in sorted(_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
