"""Space-time hot spot analysis of located, time-stamped events on Spark.

Trips are reduced to weighted points, summed into a sparse
longitude x latitude x time cube, and every occupied cell is scored
against its 26 neighbours with a Getis-Ord style z-score and a two-tailed
normal p-value. Every step is a DataFrame transformation made of built-in
Spark expressions, so Catalyst plans the whole analysis as one job.

Subpackages:

* ``functions``  column expressions (binning, study box, normal tail, text)
* ``sources``    table and text readers, strict and tolerant CSV ingest, sinks
* ``operators``  DataFrame -> DataFrame steps (points, cube, neighbours, stats, ...)
* ``plans``      composed analyses and the table-level jobs
* ``streaming``  Structured Streaming versions of the cube and related feeds
"""

from hotgrid.config import GridSpec, DEFAULT_GRID

__all__ = ["GridSpec", "DEFAULT_GRID"]
