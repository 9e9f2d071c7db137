"""Analyses written as DataFrame transformations, independent of paths and file formats.

Most are lazy. Those that iterate, or that join a small result back to the facts, trigger jobs when called
and materialize intermediate tables in the shared folder; see :mod:`lanewise.sources.workspace`.
"""
