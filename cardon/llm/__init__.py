"""Jobs that prepare text corpora for training language models.

Each module holds one operation as functions over DataFrames, and a job taking
``(spark, source_dir)`` that applies it to a whole table of the folder.
"""
