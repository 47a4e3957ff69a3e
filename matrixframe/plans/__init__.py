"""Named jobs: each reads a folder of tables and returns a result DataFrame.

Every job takes ``(spark, folder)`` and works on all datasets of the folder in
one plan. Jobs that publish tables or text write under the session's shared
checkpoint folder (``spark.checkpoint.dir``) unless given an output folder.
"""
