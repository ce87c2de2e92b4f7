"""The analyses.  Each public function takes ``(spark, source, **params)`` and returns a lazy
DataFrame; ``source`` is a folder of Parquet tables or a :class:`emporium.Tables` bundle."""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the analysis ``name`` returns, over views named as the tables."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Analyses that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
