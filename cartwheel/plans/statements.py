"""DuckDB statements that restate what each report returns, used to check the Spark jobs.

Each ``<report>.sql`` file beside the report modules reads the raw tables by their
names (``customers``, ``shop_orders``, ``order_items``, ...) and returns the report's
rows. They are plain SQL written from the reports' definitions, independent of the
Spark code; ``_canonical.sql`` holds the shared current-orders, clean-lines and
sales-lines definitions that every statement starts from.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    prelude_path = _HERE / "_canonical.sql"
    prelude = prelude_path.read_text() if prelude_path.exists() else ""
    out = {}
    for p in sorted(_HERE.glob("*.sql")):
        if p.name.startswith("_"):
            continue
        out[p.stem] = prelude + p.read_text()
    return out
