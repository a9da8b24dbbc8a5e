"""Reference results of the warehouse and market reports, in DuckDB SQL.

The statements are written independently of the Spark plans; tests run both over
the same tables and compare. Each ``<report>.sql`` is the final SELECT over the
common table expressions of ``warehouse_ctes.sql``.
"""

from __future__ import annotations

from importlib import resources

from dwelling import config


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the reports with reference SQL."""
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and entry.name != "warehouse_ctes.sql":
            names.append(entry.name[: -len(".sql")])
    return sorted(names)


def reference_sql(name: str, city: str = config.MODEL_CITY,
                  whitelist: tuple[str, ...] = config.DISTRICT_WHITELIST) -> str:
    """One DuckDB statement computing report ``name`` from the raw tables."""
    body = "WITH " + _text("warehouse_ctes") + "\n" + _text(name)
    wl = ", ".join("'" + w.replace("'", "''") + "'" for w in whitelist)
    return body.replace(":whitelist", wl).replace(":city", "'" + city + "'")
