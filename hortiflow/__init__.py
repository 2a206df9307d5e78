"""hortiflow: batch data-quality and warehouse loading for greenhouse farm data on Spark.

The library cleans staging tables, checks null, duplicate and foreign-key rules,
splits rows into passed and error sets, loads them by append, overwrite or
upsert, attributes harvests to growing batches with interval joins and builds
a yield and area-allocation reporting mart. Every job is a lazy DataFrame plan.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
