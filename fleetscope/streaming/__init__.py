"""Structured Streaming versions of the live fleet views.

``views`` holds the streaming transformations, ``sinks`` the ways their
results are kept (append-only files, an upsert changelog, a replaced table),
and ``sources`` the file stream reader. Every query keeps its progress and
state in a checkpoint folder, so a stopped query resumes where it was without
losing or double-counting documents.
"""
