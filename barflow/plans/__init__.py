"""Jobs: each function takes a session and the folder holding the landed tables and returns a DataFrame.

Jobs that write (sinks, streams) write under a fresh folder below the
session's shared checkpoint folder and return what they wrote.
"""
