"""Birth-registry analytics on Spark.

Cleans coded live-birth records into a fact table, classifies congenital anomalies from
their diagnosis codes, computes rates per 100,000 births by year, place and risk factor,
classes them for maps and dashboards, and runs trend and paired-proportion tests over many
series at once — all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
