"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a warehouse and returns a writer, to be started with the
caller's checkpoint and trigger. Trips arrive weeks late and agent clocks can run ahead, so no job
uses a watermark: it would drop rows. Instead, unbounded state is kept in tables, where it uses
storage rather than executor memory.
"""
