"""Declared schemas, readers and writers for the matframe tables."""

from matframe.sources.tables import SCHEMAS, read_table, read_tables
