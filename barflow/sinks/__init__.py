"""Sinks: warehouse tables, idempotent batch appends, keyed change logs and the message table."""
