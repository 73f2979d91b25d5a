"""tidewater: Spark jobs for a sensor-monitoring estate.

Modules:

* ``session``: session settings, the shared work folder, table loading.
* ``functions``: column expressions for parsing, cleaning and tokenizing.
* ``sources``: file, JDBC and other batch connectors.
* ``operators``: reusable DataFrame operators (readings, alarms, registry,
  wide-column cells, sensor statistics, relational helpers, vectors, MLlib).
* ``plans``: the jobs, each a function of ``(spark, data_dir)``.
* ``streaming``: stream sources, idempotent sinks and stream jobs.
"""
