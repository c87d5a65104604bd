"""Typed sources and sinks."""

from edupanel.sources.schemas import SCHEMAS
from edupanel.sources.tables import Tables, read_table
from edupanel.sources.csv import read_csv, write_csv

__all__ = ["SCHEMAS", "Tables", "read_table", "read_csv", "write_csv"]
