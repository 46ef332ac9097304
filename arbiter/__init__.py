"""arbiter: answer-and-judge evaluation of language-model replies on Spark.

The package reads question records and the stored results of model calls, cuts
each prompt into sections, decodes answer and verdict replies strictly, gives
every record an outcome, and reports score statistics, win rates, distributions
and failure breakdowns as ordinary Spark DataFrames.

Sub-packages:

* ``functions``  column expressions: prompt sections, strict JSON decoding, bins
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    JSON Lines record scans, result sinks and scans
* ``plans``      whole jobs: evaluation, resume, retries, score upserts, reports
* ``streaming``  Structured Streaming jobs over arriving replies
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
