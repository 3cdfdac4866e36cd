"""lakescope: profile how data lake tables are laid out on storage, with Spark.

Start with ``lakescope.profile`` for a live lake seen through the Spark
catalog, or ``lakescope.plans`` for jobs over an exported metadata folder.
"""

__version__ = "0.1.0"
