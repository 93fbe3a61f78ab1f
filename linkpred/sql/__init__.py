"""SQL statements that state what the named analyses return.

Each ``<name>.sql`` file is plain SQL over the tables registered as views
under their own names.  A file whose first line is ``-- prefix: <a> <b> ...``
is appended to the common table expressions in ``<a>.sql``, ``<b>.sql``,
... in that order.  The
statements define results by their set definitions, so they serve as an
independent check of the Spark plans (for example with DuckDB).
"""

from __future__ import annotations

from importlib import resources

_PREFIX_MARK = "-- prefix:"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The complete SQL statement for ``name``."""
    body = _text(name)
    first, _, rest = body.partition("\n")
    if first.startswith(_PREFIX_MARK):
        parts = [_text(p).rstrip() for p in first[len(_PREFIX_MARK):].split()]
        return "\n".join(parts) + "\n" + rest
    return body


def names() -> list[str]:
    """Every analysis that has a statement (prefix files excluded)."""
    out = []
    for entry in resources.files(__package__).iterdir():
        n = entry.name
        if n.endswith(".sql") and not n.endswith("_prefix.sql"):
            out.append(n[: -len(".sql")])
    return sorted(out)
