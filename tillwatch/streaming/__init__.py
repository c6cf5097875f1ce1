"""Streaming jobs that update tables incrementally as files arrive.

Rows can reach the bank months late and must still be processed, so no job uses a watermark. Each job produces the
same final table regardless of batch size or arrival order, and replaying a batch is idempotent.
"""
