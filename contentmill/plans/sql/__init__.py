"""DuckDB SQL stating what each migration job returns, over the source tables registered as
views under their own names. Used to check the Spark jobs."""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
