"""Storage levels used when a job keeps an intermediate result for several passes."""

from pyspark import StorageLevel

# Keep in memory, spill what does not fit to local disk instead of recomputing it.
MEMORY_AND_DISK = StorageLevel.MEMORY_AND_DISK
