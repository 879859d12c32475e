"""gridspark: PySpark jobs that turn landed college-football feeds into tables and models.

The package is organised by role:

* ``sources``   -- declared schemas of the landed feeds, readers and sinks (CSV, raw bodies,
  partition overwrite, the HTTP fetch job).
* ``functions`` -- column expressions (number parsing, null filling, name cleaning, JSON checks).
* ``operators`` -- reusable ``DataFrame -> DataFrame`` operators (flattening, latest version per
  key, form windows, pivots, joins, splits, scaling, metrics).
* ``plans``     -- the jobs a data team runs, each a function of ``(spark, root)`` reading the
  landed tables under ``root``.
* ``streaming`` -- Structured Streaming versions of the merge and flatten jobs.
"""

__version__ = "0.1.0"
