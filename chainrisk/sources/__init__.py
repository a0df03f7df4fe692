"""Readers: Parquet tables, document exports, JDBC tables, address sets and the contract topic."""

from chainrisk.sources.tables import read_table, table_path
from chainrisk.sources.documents import scan_documents, scan_jdbc, read_address_set
from chainrisk.sources.topic import TOPIC_SCHEMA, read_topic, read_topic_stream

__all__ = [
    "read_table", "table_path", "scan_documents", "scan_jdbc", "read_address_set",
    "TOPIC_SCHEMA", "read_topic", "read_topic_stream",
]
