"""Hospital discharge intake, data-quality review and facility reporting on Apache Spark."""

__version__ = "0.1.0"
