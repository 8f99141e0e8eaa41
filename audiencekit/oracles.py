"""DuckDB SQL that states what some queries return, for checking them.

Each ``<name>.sql`` file lives beside the module that computes the query and
reads the shop tables as views named after them; ``{as_of}`` is replaced
with the run time and ``{views}`` with the shared definitions of
``operators/_views.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_HERE.rglob("*.sql")) if not p.stem.startswith("_")}


def _views() -> str:
    """Shared view definitions (``_views.sql``) that a query pulls in with ``{views}``."""
    text = (_HERE / "operators" / "_views.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def oracle_queries(as_of: str) -> dict[str, str]:
    views = _views()
    return {
        name: path.read_text().replace("{views}", views).replace("{as_of}", as_of)
        for name, path in _sql_files().items()
    }
