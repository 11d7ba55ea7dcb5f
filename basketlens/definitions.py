"""Reference SQL queries for validating job results with DuckDB.

Each query is stored in the ``sql`` directory of its job's package. The queries are written for
clarity, not speed, and expect each input table to be registered as a view of the same name.
"""

from importlib.resources import files


def with_shared_ctes(query: str) -> str:
    """Wrap a query with the shared CTEs, such as ``attributed``."""
    shared_ctes = (files(__package__) / "shared_terms.sql").read_text()
    return f"{shared_ctes}SELECT * FROM (\n{query})"


def get_job_sql(job_name: str) -> str:
    """Return the reference query for ``job_name``, including the shared CTEs."""
    for package in files(__package__).iterdir():
        sql_file = package / "sql" / f"{job_name}.sql"
        if sql_file.is_file():
            return with_shared_ctes(sql_file.read_text())
    raise KeyError(f"no SQL definition of {job_name}")
