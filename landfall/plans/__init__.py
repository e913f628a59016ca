"""Jobs of the lake: table builds, reports, quality checks and models.

Each job comes in two layers: a function of DataFrames, which does the work,
and a function of ``(spark, root)``, which reads the raw inputs under a lake
root and calls it.
"""
