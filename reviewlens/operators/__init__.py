"""DataFrame-to-DataFrame analyses.  None of them triggers a Spark action."""
