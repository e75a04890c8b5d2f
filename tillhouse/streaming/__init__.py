"""Structured Streaming jobs that incrementally update warehouse tables.

Sales arrive weeks late and none may be dropped, so no watermark could safely evict Spark's state.
The jobs persist state in their tables instead of the state store, and a micro-batch reads only the
weeks it affects. Each job returns a writer; the caller sets the trigger and starts the query.
"""
