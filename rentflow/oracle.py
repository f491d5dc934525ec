"""Plain-SQL statements of what queries return, for checking the Spark plans.

Some queries have a second, independent statement as a ``<name>.sql`` file
beside their operator code. The statements read the raw feed tables by name
(users, vehicles, locations, rental_transactions, landed_files,
archive_requests) and may refer to other statements by their names, such as
``clean_rentals``; ``standalone_sql`` inlines those as common table
expressions so any SQL engine with the raw tables as views can run it.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_DIRS = [p for p in (_ROOT / "operators", _ROOT / "plans", _ROOT / "streaming") if p.is_dir()]


def _files(extra_dirs=()) -> dict[str, Path]:
    out = {}
    for d in [*_DIRS, *map(Path, extra_dirs)]:
        for f in sorted(d.glob("*.sql")):
            out[f.stem] = f
    return out


def names(extra_dirs=()) -> list[str]:
    """Names of all queries that have a SQL statement (in the library and ``extra_dirs``)."""
    return sorted(_files(extra_dirs))


def statement(name: str) -> str:
    """The SQL file of one query, as written."""
    return _files()[name].read_text()


def _refs(sql: str, known: set[str], own: str) -> list[str]:
    body = re.sub(r"--[^\n]*", "", sql)
    return [n for n in sorted(known) if n != own and re.search(rf"\b{re.escape(n)}\b", body)]


def standalone_sql(name: str, extra_dirs=()) -> str:
    """The statement with every referenced statement inlined as a CTE, dependencies first.

    ``extra_dirs`` are further folders of ``<name>.sql`` statements that may
    refer to the library's statements.
    """
    files = _files(extra_dirs)
    known = set(files)
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cyclic SQL references: {stack + (n,)}")
        for dep in _refs(files[n].read_text(), known, n):
            visit(dep, stack + (n,))
        order.append(n)

    visit(name, ())
    deps = order[:-1]
    main = re.sub(r"--[^\n]*\n", "\n", files[name].read_text()).strip().rstrip(";")
    if not deps:
        return main
    ctes = ",\n".join(
        f"{d} AS (\n{re.sub(r'--[^\n]*\n', '\n', files[d].read_text()).strip().rstrip(';')}\n)" for d in deps
    )
    if re.match(r"(?i)^with\s", main):
        return f"WITH {ctes},\n{main[5:]}"
    return f"WITH {ctes}\n{main}"
