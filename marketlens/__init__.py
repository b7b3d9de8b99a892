"""marketlens: yearly stock-market reports built as Spark DataFrame jobs.

The library turns daily price bars and company listings into per-ticker and
per-industry yearly reports.  Every operator is a ``DataFrame -> DataFrame``
function made of Spark built-ins, so Catalyst plans, prunes and pushes down the
work and nothing runs row by row in Python.

Subpackages:

* ``functions`` - column expressions (years, percentage changes, rounding,
  null tokens, CSV line splitting and parsing).
* ``sources``   - table readers with declared schemas, CSV scans and sinks,
  catalog tables.
* ``operators`` - cleaning, joins, yearly aggregates, window-style attachments,
  ranking, data-quality checks and feed validation.
* ``plans``     - end-to-end reports and the job functions that run them over a
  folder of tables.
* ``streaming`` - Structured Streaming jobs over the delivery feed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
