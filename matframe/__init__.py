"""matframe: materials and molecule analytics on Spark DataFrames.

Operators take and return DataFrames; jobs in ``matframe.plans`` compose
them from the raw tables; ``matframe.streaming`` keeps tables current from
streamed inputs.
"""

__version__ = "0.1.0"
