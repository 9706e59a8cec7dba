"""tallyframe: batch and streaming analytics for a results archive of multi-sport Games.

Raw entry rows are cleaned, enriched from the committee lookup and turned into
medal tallies, career summaries, participation measures, all-time rankings,
data-quality reports and chart datasets, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
