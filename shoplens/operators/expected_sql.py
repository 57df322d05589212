"""DuckDB SQL that states, independently of Spark, what each query returns.

The statements read the raw tables by name (``raw_customers``,
``raw_products``, ``raw_orders``, ``raw_order_items``, ``raw_returns``) and
are used by the test suite to check the Spark results. ``{clean_star}`` in a
statement expands to the shared cleaning and order-financials expressions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


@cache
def statement(name: str) -> str:
    """The full SQL for query ``name``."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    if "{clean_star}" in text:
        star = (SQL_DIR / "clean_star.sql").read_text(encoding="utf-8")
        star = "\n".join(line for line in star.splitlines() if not line.startswith("--"))
        text = text.replace("{clean_star}", star)
    return text


def names() -> list[str]:
    """Every query that has an expected-result statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "clean_star")
