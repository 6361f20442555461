"""The business logic, as functions from DataFrames to DataFrames. Plans know no locations.

Some start jobs while they are being built: to look for hot keys, or to store a step in scratch
space. None changes anything else.
"""
