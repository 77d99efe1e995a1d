"""Rankings and tables maintained with Structured Streaming.

The feed has no upper bound on how late a message or its duplicate can arrive, so these jobs use no watermark.
Their results are exact for any arrival order, and their state is stored on disk in RocksDB.
"""
