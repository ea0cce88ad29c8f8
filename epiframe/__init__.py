"""epiframe: Spark analyses of epidemic, economic and social-media data.

``epiframe.plans.jobs`` has one ready-to-run job per analysis, taking a
session and the folder of input tables; the operators they compose live in
``epiframe.operators`` and take and return DataFrames.
"""

__version__ = "0.1.0"
