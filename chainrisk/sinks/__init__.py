"""Writers: JSON lines, CSV, address sets, the contract topic and versioned snapshots."""

from chainrisk.sinks.files import write_address_set, write_csv, write_jsonl
from chainrisk.sinks.topic import publish_messages

__all__ = [
    "write_address_set", "write_csv", "write_jsonl", "publish_messages",
    
]
