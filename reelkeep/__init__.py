"""Load, publish and analyse a film and television catalog and its ratings on Apache Spark."""

__version__ = "0.1.0"
