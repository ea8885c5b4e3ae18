"""newsloom: tag-overlap news recommendation, near-duplicate demotion and
corpus text jobs, written as Spark DataFrame plans.

Subpackages:

* ``sources``   – schemas, readers and writers for the article store and feeds
* ``functions`` – column expressions (tag parsing, lengths, markup, hashing)
* ``operators`` – DataFrame-in, DataFrame-out building blocks
* ``plans``     – end-to-end batch jobs composed from the operators
* ``streaming`` – Structured Streaming versions of the incremental jobs
"""

from newsloom.config import RecommendParams

__all__ = ["RecommendParams"]
