"""Structured Streaming jobs over arriving ridership rows and export files.

Every job reads a file source (a landing folder, or a table path given as a
glob), keeps its progress in a checkpoint folder, and writes each micro-batch
under its batch id with overwrite, so a batch replayed after a stop replaces
its own output instead of adding to it.
"""
