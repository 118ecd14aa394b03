"""PySpark analytics for a course provider: subtitles, logs, exam results and site visits.

Each subject area is a package of DataFrame transforms with a ``jobs`` module that connects them
to the input tables. ``python -m lectern --list`` shows every job.
"""

from lectern.sources.inputs import Inputs, read_table

__all__ = ["Inputs", "read_table"]
