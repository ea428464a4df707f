"""tabspark: audit, profile and model tables with a yes/no outcome on Apache Spark.

The library is organised by what a data team does with such a table:

* ``tabspark.sources``    reading raw files with a declared schema, writing result tables
* ``tabspark.functions``  column expressions shared by every operator (stripping, parsing, maths)
* ``tabspark.operators``  DataFrame operators: cleaning, quality checks, profiles, features,
                          splits, the neural classifier, evaluation metrics and change feeds
* ``tabspark.streaming``  Structured Streaming jobs over the account change feed
* ``tabspark.plans``      end-to-end jobs that read the subscriber tables from a folder

Every operator takes and returns DataFrames and receives column names as arguments; the
subscriber layout is only one preset (``tabspark.spec.SUBSCRIBERS``).
"""

__version__ = "0.1.0"
