"""Result tables that Structured Streaming updates incrementally as ratings arrive.

None of them uses a watermark: late ratings are always included, and the final result does
not depend on arrival order, batch sizes or restarts.
"""
