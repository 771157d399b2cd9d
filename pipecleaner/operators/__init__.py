"""DataFrame-to-DataFrame operators that the jobs in ``plans`` compose."""
