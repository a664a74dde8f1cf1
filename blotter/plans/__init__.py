"""The named jobs over the complaint tables; each takes ``(spark, root)``."""
