"""Compute expected query results with DuckDB."""

import duckdb
import pyarrow as pa

from larderline.queries import load_sql_statement
from larderline.sources.archive import SCHEMAS
from tests.support import plain_parsers

# Tables populated by the reference parsers: name -> (raw source table, schema DDL).
_PARSED_TABLES = {
    "notice_links": (
        "listing_pages",
        "listing_id BIGINT, crawl_id BIGINT, position INT, url TEXT, title TEXT, "
        "listed_at TIMESTAMPTZ",
    ),
    "notice_detail": (
        "notice_pages",
        "fetch_id BIGINT, crawl_id BIGINT, url TEXT, fetched_at TIMESTAMPTZ, full_text TEXT, "
        "publication_date TEXT, error TEXT",
    ),
    "grocery_documents": (
        "report_files",
        "filename TEXT, file_size_bytes BIGINT, page_number INT, page_text TEXT",
    ),
    "report_extraction_audit": (
        "report_files",
        "path TEXT, outcome TEXT, pages INT, empty_pages INT, short_pages INT, characters BIGINT",
    ),
}


class DuckDBOracle:
    """Test oracle that queries a directory of raw tables with in-process DuckDB."""

    def __init__(self, data_dir):
        self._db = duckdb.connect()
        for name in SCHEMAS:
            self._db.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for table_name, (source_table, schema) in _PARSED_TABLES.items():
            self._db.execute(f"CREATE TABLE {table_name} ({schema})")
            if rows := list(
                getattr(plain_parsers, table_name)(self.rows(f"FROM {source_table}"))
            ):
                columns = {
                    f"c{index}": column for index, column in enumerate(zip(*rows))
                }
                self._db.from_arrow(pa.table(columns)).insert_into(table_name)

    def table(self, sql):
        """Run a query and return an Arrow table, expanding ``{name}`` to that library SQL file."""
        return self._db.sql(sql.format_map(_SqlStatementLookup())).to_arrow_table()

    def rows(self, sql):
        return self.table(sql).to_pylist()


class _SqlStatementLookup(dict):
    def __missing__(self, name):
        return f"({load_sql_statement(name)})"
