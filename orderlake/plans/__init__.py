"""Pipeline stages and the reports built on them.

``SalesModel`` wires the stages lazily over a set of feeds; the ``run_*``
functions in each module take ``(spark, source_dir)``, build what they need
from the feeds under ``source_dir`` and return the resulting DataFrame.
"""

from orderlake.plans.model import SalesModel

__all__ = ["SalesModel"]
