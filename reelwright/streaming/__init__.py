"""Structured Streaming jobs that process files as they arrive in a directory.

None uses a watermark, because ratings arrive up to a year late and no row may be dropped. State that
scales with the number of films or dates is kept in Spark's state store; state that would scale with
the rating log itself is kept in warehouse tables.
"""
