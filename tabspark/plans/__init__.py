"""End-to-end jobs over a folder of subscriber tables.

Every job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` with
their declared schemas and returns a DataFrame; jobs that persist results write them under
the shared folder named by ``spark.checkpoint.dir`` and return the written table.
"""
