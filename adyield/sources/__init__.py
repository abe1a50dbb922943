"""Readers and writers for the raw inputs and the derived tables."""

from adyield.sources.tables import (MissingInputError, load_raw_tables, read_csv_table,
                                    read_json_table, read_table, read_written_table, size_on_disk,
                                    write_csv, write_table)

__all__ = ["MissingInputError", "load_raw_tables", "read_csv_table", "read_json_table",
           "read_table", "read_written_table", "size_on_disk", "write_csv", "write_table"]
