"""Row-level and aggregate operators of the pipeline.

``sql/`` holds a reference statement per report, written for DuckDB over the
tables registered as views under their own names.  They restate what each
report returns in plain SQL and serve as independent checks of the operators.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL statement of report ``name``."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()
