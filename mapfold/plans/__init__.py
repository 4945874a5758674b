"""Ready-to-run jobs: operators wired to the named tables of a data folder.

``sql/`` holds, for many jobs, a DuckDB statement over the same tables that
states what the job returns; the tests compare the two.
"""

from importlib.resources import files as _package_files


def sql_text(name: str) -> str:
    """The DuckDB statement ``sql/<name>.sql``."""
    return _package_files(__package__).joinpath("sql", f"{name}.sql").read_text()
