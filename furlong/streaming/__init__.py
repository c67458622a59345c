"""Streaming jobs that update tables incrementally as scraped files arrive.

Results can arrive days or years late and must still be processed, so no watermark could safely
evict state. State is kept in stored tables instead, and each micro-batch reads only the affected
partitions and upserts only the changed rows.
"""
