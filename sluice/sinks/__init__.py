"""Sinks: key-value stores, text files, topics and tables."""
from sluice.sinks.kv import RedisKeyValueStore, TableKeyValueStore, hash_records, key_records
from sluice.sinks.tables import read_version, upsert_version

__all__ = [ "RedisKeyValueStore",
           "TableKeyValueStore", "hash_records", "key_records", "read_version",
           "upsert_version"]
