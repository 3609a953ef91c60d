"""Tables maintained incrementally with Structured Streaming.

Each function processes the available data and returns; the next call resumes from its checkpoint.
Reports can arrive weeks late and must still be counted, so no stream uses a watermark. State therefore
grows with the history. It is kept in tables or in RocksDB, unless the session configures another state store.
"""
