"""Find released images that still need a thumbnail or a viewer story, and turn
that backlog into reports and samplesheets, as Spark DataFrame jobs.

``rendertrack.queries`` has one ready-to-run job per report; the packages
below hold the pieces they are built from.
"""

__version__ = "0.1.0"
