"""reelstar: a Spark-native video-engagement ELT.

Landed media statistics and visitor feeds become a star schema (``dim_media``,
``dim_visitor``, ``fact_engagement``), with data-quality checks, incremental and
streaming refreshes, and a warehouse load.  Every transformation is a DataFrame
function; paths, ids and the run clock are arguments and nothing runs at import.
"""

__version__ = "0.1.0"
