"""Trip, weather and ride-event analytics as Spark DataFrame and Structured Streaming jobs.

The package is organised by role:

* ``ridelake.functions`` - column expressions (exact rounding, labels, number parsing, ids).
* ``ridelake.sources``   - declared schemas, readers, sinks and the monthly landing step.
* ``ridelake.operators`` - DataFrame -> DataFrame transformations (cleaning, weather,
  zones, marts, star schema, reports, ride events).
* ``ridelake.streaming`` - the ride-event stream job and streaming aggregates.
* ``ridelake.plans``     - end-to-end jobs and queries that read a folder of source tables.
"""

__version__ = "0.1.0"
