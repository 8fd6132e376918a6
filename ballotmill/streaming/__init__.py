"""Streaming jobs that process a table incrementally as new files arrive.

Each job processes the available data and returns its stored result. Rerunning it with the same
``out`` resumes from its checkpoint without losing or duplicating rows. No job uses a watermark,
because late data must always be included.
"""
