"""acuity: emergency-department triage classification on Spark.

The package turns visit records that mix vitals, categories and a short
free-text complaint into triage-level predictions and reports:

* ``sources``   - reading the visit tables, CSV files and the run log.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - DataFrame-to-DataFrame steps (joins, aggregates, windows).
* ``models``    - Spark ML estimators: feature state, learners, the cascade.
* ``plans``     - complete jobs, one function per report or prediction.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
