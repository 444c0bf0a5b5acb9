"""Run the library's DuckDB queries against a directory of source tables."""

import duckdb

from lotbook.queries import sql
from lotbook.sources.schemas import SOURCE_FIELDS


class DuckDbResults:
    """Query results by name, as lists of dicts. Each is materialized once and reused downstream."""

    def __init__(self, source_dir):
        self.connection = duckdb.connect()
        for table in SOURCE_FIELDS:
            self.connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(
                table
            )

    def __getitem__(self, name):
        for table in [*sql.prerequisites(name), name]:
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {table} AS {sql.query_text(table)}"
            )
        return self.connection.table(name).to_arrow_table().to_pylist()
