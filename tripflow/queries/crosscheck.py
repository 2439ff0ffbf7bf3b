"""Reference DuckDB SQL for cross-checking query results against a second engine.

`sql/<name>.sql` defines the expected result of the query `<name>`. It reads the input tables as views with the same
names and can reference any file in `sql/shared` as a view. Result timestamps are timezone-naive UTC.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def list_sql_queries(folder: Path = SQL_FOLDER) -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(path.stem for path in folder.glob("*.sql"))


def expected_sql(name: str, folder: Path = SQL_FOLDER) -> str:
    """Return a query's reference SQL, including the shared views it depends on."""
    return with_shared_views((folder / f"{name}.sql").read_text())


def with_shared_views(statement: str) -> str:
    """Prepend the shared views that `statement` depends on as CTEs."""
    shared_views = {
        path.stem: path.read_text()
        for path in sorted((SQL_FOLDER / "shared").glob("*.sql"))
    }
    referenced_views: dict[str, str] = {}

    def collect_referenced_views(sql: str) -> None:
        for view, definition in shared_views.items():
            if view not in referenced_views and re.search(
                rf"\b(FROM|JOIN) {view}\b", sql
            ):
                collect_referenced_views(definition)
                referenced_views[view] = definition

    collect_referenced_views(statement)
    ctes = ",\n".join(
        f"{view} AS (\n{definition})" for view, definition in referenced_views.items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statement})" if referenced_views else statement
    )
