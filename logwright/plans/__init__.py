"""Jobs over the topic archives, one module per log.

Each job is a function ``(spark, folder, ...) -> DataFrame`` that reads the tables it
needs from ``folder`` and returns the result; the building blocks it composes take and
return DataFrames, so they also apply to streams.
"""
