"""tablekit: profiling, cleaning, feature engineering, machine learning, text jobs,
rule-driven reports and keyed change logs, all expressed as Spark DataFrame jobs.

Modules:

* ``sources``    -- readers and writers (parquet tables, LIBSVM lines, CSV, XML, text sinks)
* ``functions``  -- reusable Column expressions (hash splits, Java-style splitting, parsing)
* ``operators``  -- table-in, table-out operators (relational, profiling, text, features,
                    models, evaluation, reports, validation, change logs, ledgers)
* ``streaming``  -- Structured Streaming versions of the keyed state jobs
* ``plans``      -- named end-to-end queries over the project tables, each a function of
                    ``(spark, tables_dir)`` returning a DataFrame
"""

__version__ = "0.1.0"
