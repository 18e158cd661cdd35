"""Ready-made jobs over a folder of landed Parquet exports.

Every job is a function ``(spark, export_dir) -> DataFrame``.  Jobs that need
the layer tables build them in a lake of their own under the session's
warehouse (one per export folder, Spark application and scenario), so a
report always reads tables produced by the run it describes.
"""
