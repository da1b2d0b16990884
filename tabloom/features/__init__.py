"""Feature estimators and transformers, implemented as ``pyspark.ml`` stages with persistence support."""
