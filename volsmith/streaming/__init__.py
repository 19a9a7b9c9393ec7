"""Structured Streaming jobs over tables that grow by files.

A stream reads the table where it lies. Its progress and state are in the checkpoint of its
``place``, a folder under which it also keeps its results: naming the same place again goes on
with the files that have come since, after a stop as after a failure. Every run processes all that
has arrived and ends.
"""
