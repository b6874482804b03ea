"""Link-graph analytics and object-pool operators on Spark DataFrames.

The package extracts titles and links from wiki-style page dumps, builds the
directed link graph, scores its pages with fixed-round PageRank in three
parsing modes, reads and writes the text formats of ranking runs, and applies
bulk operations and request logs to tables of named binary objects.
"""

MULTIGRAPH = "multigraph"
DISTINCT_LINKS = "distinct_links"
PER_RECORD = "per_record"
MODES = (MULTIGRAPH, DISTINCT_LINKS, PER_RECORD)
