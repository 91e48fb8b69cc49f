"""Table-level building blocks shared by the jobs in ``bankfeeds.plans``."""
