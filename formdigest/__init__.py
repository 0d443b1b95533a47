"""formdigest: weekly, consent-aware coach feedback reports as Spark DataFrame jobs.

Raw form submissions (JSON answer documents) are flattened, merged into one
response per submission, filtered by the member's consent, matched to a coach
directory and summarised per coach and week into ready-to-send HTML reports.
Every step is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function built
from Spark's own expressions, so the same plan runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
